"""Helpers for event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_window(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != window]
    return df.select(
        F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end"), *others
    )
