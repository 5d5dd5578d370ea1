"""Small helpers that several text operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.config import fresh_dir
from cinelytics.operators.joins import salted_join

#: Characters between words: space, tab, newline, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows can read it several times, and a lost executor costs no
    recomputation of what went before. ``options`` are those of the Parquet writer.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_lookup(
    left: DataFrame, lookup: DataFrame, on: list[str], spread: list[str], how: str = "left", most_rows: int = 10_000
) -> DataFrame:
    """``left`` joined to ``lookup``, which has few rows per key.

    The lookup is stored and counted first. Up to ``most_rows`` rows it is
    broadcast, and ``left`` stays where it is; beyond, both sides are shuffled
    with each key dealt to several tasks by the ``spread`` columns.
    """
    lookup = stored(lookup, "lookup")
    if lookup.limit(most_rows + 1).count() <= most_rows:
        return left.join(F.broadcast(lookup), on, how)
    return salted_join(left, lookup, on, how, spread)


def join_counted(left: DataFrame, right: DataFrame, on: list[str], count: str, spread: list[str], often: int = 10_000) -> DataFrame:
    """``left`` joined to ``right``, which has one row per key and in ``count`` the number of ``left`` rows with it.

    Keys of more than ``often`` rows are few and joined apart, so that no task gets
    all rows of one; the others are shuffled once, without copies of ``right``.
    """
    common = right.where(F.col(count) > often)
    others = join_lookup(left, common.select(on), on, spread, "left_anti").join(right.where(F.col(count) <= often), on)
    return join_lookup(left, common, on, spread, "inner").unionByName(others)
