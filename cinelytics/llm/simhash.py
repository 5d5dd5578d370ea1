"""Near-duplicate documents by SimHash, with links found through ball hashing.

A document's fingerprint has 64 bits, each the majority vote of its shingle
hashes. Two documents are linked when their fingerprints differ in at most four
bits. To find the links without comparing pairs, the two ends meet in the
middle: each fingerprint emits every value within two bits of itself, and linked
fingerprints emit at least one value in common.

Two bits make 2,081 values for a fingerprint. Most fingerprints have no
neighbour, so a coarse round first sets those aside, without loss: of three
thirds of the bits, some two hold at most two of four differences, so linked
fingerprints come within one bit of a common value there.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.text import stored
from cinelytics.operators.components import connected_components
from cinelytics.operators.joins import salted_join

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number; 0 without words."""
    found = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(breaks + 1).tolist()]
    ends = [*breaks.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)], np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` per row, the fingerprint as a signed long.

    Words are split at ASCII white space, A-Z is lower-cased, and every shingle
    counts as often as it occurs. A null text has no words.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
            signed = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), signed], ["doc_id", "text_hash", "fingerprint"]
            )

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(of_batches, f"doc_id {kind}, text_hash bigint, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """All masks with up to ``most`` of the given bits set."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def _variants(value: Column, bits: list[int], most: int) -> Column:
    """All values that differ from ``value`` in up to ``most`` of the given bits."""
    return F.transform(F.lit(_flips(bits, most)), lambda flip: value.bitwiseXOR(flip))


def _with_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that meet another one when a third of the bits is left out.

    Two of the three parts hold at most two thirds of the differences; half of
    those, rounded up, is as far as each side has to go.
    """
    reach = (2 * distance // 3 + 1) // 2
    met = Window.partitionBy("part", "key")
    emitted = None
    for part in range(3):
        bits = [b for b in range(64) if b % 3 != part]
        rest = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        one = prints.select("fingerprint", F.lit(part).alias("part"), F.explode(_variants(rest, bits, reach)).alias("key"))
        emitted = one if emitted is None else emitted.union(one)
    return (
        emitted.withColumns({"low": F.min("fingerprint").over(met), "high": F.max("fingerprint").over(met)})
        .where("low != high")
        .select("fingerprint")
        .distinct()
    )


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``(fingerprint, other)`` pairs at ``distance`` bits or less that connect all linked fingerprints.

    Fingerprints that emit the same value are all within ``distance`` of each
    other, so each is linked to the smallest of them only: a group of n needs n
    links, not n squared. ``distance`` is even.
    """
    near = stored(_with_neighbours(prints.select("fingerprint").distinct(), distance), "simhash_near")
    ball = _variants(F.col("fingerprint"), list(range(64)), distance // 2)
    met = Window.partitionBy("variant")
    return (
        near.select("fingerprint", F.explode(ball).alias("variant"))
        .withColumn("other", F.min("fingerprint").over(met))
        .where("fingerprint != other")
        .select("fingerprint", "other")
        .distinct()
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included; documents without words share fingerprint zero and are linked
    like any others. Rows with a null id take part, but name a component only if
    it has no other id.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    found = connected_components(links(prints, distance), "fingerprint", "other")
    groups = (
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("smallest"))
        .join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    # Each fingerprint is one row here; a group of copies has been reduced to it.
    named = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    components = groups.join(named, "component").select("fingerprint", "component_id")
    return salted_join(prints, components, ["fingerprint"], "inner", ["doc_id", "text_hash"], salts=4).select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that share that id keep the one with the smallest text hash, and of
    equal rows one stays.
    """
    found = near_duplicates(docs, shingle_words, distance)
    first = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(F.struct(F.col("component_id").alias("doc_id"), "text_hash").alias("_place"))
    )
    placed = docs.withColumn("_place", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return placed.join(first, "_place", "left_semi").dropDuplicates(["_place"]).drop("_place")


def hexadecimal(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
