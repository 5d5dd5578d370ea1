"""Connected components of graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.config import shared_root
from cinelytics.operators.joins import salted_join


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node; the
    component is its smallest node.

    Alternates two steps until the links stop changing. The first hangs every
    node's larger neighbours on the smallest node it knows; the second does the
    same with its smaller neighbours. Paths shrink by a factor each time, so a
    chain of n nodes takes about log n rounds. Every step is a grouped minimum
    (reduced before the shuffle) and a salted join, so a node with a third of
    all links does not end up in one task. Links are checkpointed each round.
    Null nodes and self-links are ignored.
    """
    shared_root(edges.sparkSession)  # names the checkpoint folder where the session has none
    links = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(links)
    while True:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.union(roots).select("node", F.col("root").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node it knows."""
    smaller = links.groupBy(F.col("node").alias("via")).agg(F.min("root").alias("smallest"))
    moved = salted_join(links.withColumnRenamed("root", "via"), smaller, ["via"], "left", ["node"])
    return moved.select("node", F.coalesce("smallest", "via").alias("root")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    moved = salted_join(links, smallest, ["node"], "inner", ["root"])
    own = smallest.select("node", F.col("smallest").alias("root"))
    others = moved.where(F.col("root") != F.col("smallest")).select(
        F.col("root").alias("node"), F.col("smallest").alias("root")
    )
    return own.union(others).distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(right, label)`` for every ``right`` node: the smallest ``right`` node
    reachable through shared ``left`` nodes.

    Each left node links its right nodes to the smallest of them, which keeps
    the links as few as the edges.
    """
    known = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    smallest = known.groupBy(left).agg(F.min(right).alias("_smallest"))
    links = salted_join(known, smallest, [left]).select(right, "_smallest").distinct()
    found = connected_components(links, right, "_smallest").withColumnRenamed("node", right)
    return (
        known.select(right)
        .distinct()
        .join(found, right, "left")
        .select(right, F.coalesce("component", right).alias("label"))
    )


def component_sizes(edges: DataFrame, left: str, right: str, labels: DataFrame) -> DataFrame:
    """Per component: number of ``right`` nodes and of ``left`` nodes."""
    rights = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rights"))
    known = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    lefts = (
        salted_join(known, labels, [right], "inner", [left])
        .select(left, "label")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("lefts"))
    )
    return rights.join(lefts, "label", "left")
