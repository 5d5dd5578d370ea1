"""Deterministic choice of one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per distinct ``keys``, the row that is greatest by ``order``, then
    by all remaining columns in table order.

    Nulls rank lowest (Spark's struct ordering), text compares by code point.
    Whole-row repeats collapse. This is one hash aggregate with a partial
    (map-side) step, so a key that holds a third of all rows is reduced on every
    map task before the shuffle, and the result does not depend on file order.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row")))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)
