"""Joining texts that differ by a few edits, without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: Column, length: Column, part: Column, parts: int, shift: Column) -> Column:
    """Part number ``part`` of a text of ``length`` characters cut into ``parts``, read ``shift`` places further on; null outside."""
    start = F.floor(length * part / parts).cast("int")
    end = F.floor(length * (part + 1) / parts).cast("int")
    at = start + shift
    return F.when((at >= 0) & (at + end - start <= F.length(text)), F.substr(text, at + 1, end - start))


def within_edits(left: DataFrame, right: DataFrame, on: list[str], text: str, edits: int = 2) -> DataFrame:
    """``left`` and ``right`` rows that agree in ``on`` and whose ``text`` differs by at most ``edits``.

    An edit inserts, removes or replaces one character. Of a text cut into one part
    more than there are edits, one part is still whole in the other text, at most
    ``edits`` places away. So the parts are joined, and only texts with a common
    part are compared. ``right`` must have a column ``id`` of distinct values; the
    result has all columns of ``left``, ``id`` and ``edits``, and repeats none.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("_part")
    near = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    other = right.select(*on, "id", F.col(text).alias("_other"), F.length(text).alias("_length"), parts)
    other = other.withColumn("_piece", _part(F.col("_other"), F.col("_length"), F.col("_part"), edits + 1, F.lit(0)))
    probes = left.select("*", parts).withColumn("_longer", near).withColumn("_shift", near).withColumn("_length", F.length(text) + F.col("_longer"))
    probes = probes.where("_length >= 0").withColumn("_piece", _part(F.col(text), F.col("_length"), F.col("_part"), edits + 1, F.col("_shift")))
    met = probes.join(other, [*on, "_length", "_part", "_piece"]).select(*left.columns, "id", "_other").distinct()
    return met.withColumn("edits", F.levenshtein(text, "_other")).where(F.col("edits") <= edits).drop("_other")
