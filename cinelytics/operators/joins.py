"""Joins whose key may be hot: one value can hold a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", spread: list[str] | None = None, salts: int = 16,
    tasks: int | None = None,
) -> DataFrame:
    """``left`` joined to ``right`` on ``on``, with each key's left rows dealt to ``salts`` tasks.

    The salt is a hash of the ``spread`` columns of ``left`` (all but the keys by
    default), so a task that runs again deals its rows the same way. ``right`` is
    repeated once per salt: it should hold few rows per key and be much smaller
    than ``left``. ``how`` is any join type that only keeps rows through ``left``
    (inner, left, left_semi, left_anti). ``tasks`` fixes the number of tasks that
    join, for results whose rows take far more memory than the shuffled ones.
    """
    columns = spread or [c for c in left.columns if c not in on]
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if tasks is not None:
        dealt, copies = (side.repartition(tasks, *on, "_salt") for side in (dealt, copies))
    return dealt.join(copies, [*on, "_salt"], how).drop("_salt")
