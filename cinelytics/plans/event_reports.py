"""Batch reports over stored rating messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.payload import parse_object_list
from cinelytics.plans.ingest import decode_rating_events


def event_genre_names(events: DataFrame) -> DataFrame:
    """One row per genre object of each message: position, id and name."""
    decoded = decode_rating_events(events).select("partition", "offset", parse_object_list("genres").alias("g"))
    rows = decoded.select("partition", "offset", F.posexplode("g").alias("pos", "obj"))
    raw_id = F.col("obj").getItem("id").try_cast("decimal(38,6)")
    whole_id = F.when(raw_id == F.floor(raw_id), raw_id.try_cast("bigint"))
    return rows.select(
        "partition",
        "offset",
        (F.col("pos") + 1).cast("int").alias("position"),
        whole_id.alias("genre_id"),
        F.col("obj").getItem("name").alias("genre"),
    )


def event_user_activity(events: DataFrame) -> DataFrame:
    """Per live rater: messages, distinct titles, mean rating, first and last
    message time."""
    decoded = decode_rating_events(events).where(F.col("user_id").isNotNull())
    return decoded.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("original_title").alias("titles"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def heavy_hitter_titles(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles drawing at least ``min_share`` of all titled messages.

    Counts are exact: a partial aggregate per title is cheaper than a sketch
    here. The total is the sum of these counts, so messages are decoded once.
    """
    titled = decode_rating_events(events).select("original_title").where(F.col("original_title").isNotNull())
    counts = titled.groupBy("original_title").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).scalar()
    return counts.select("original_title", "messages", (F.col("messages") / total).alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )


def late_event_audit(events: DataFrame, delay_ms: int = 1000, block_bits: int = 16) -> DataFrame:
    """Messages that arrived after a younger message of their partition by more
    than ``delay_ms``.

    The running maximum of earlier timestamps is computed in offset blocks of
    ``2**block_bits``: a window inside each block, plus the maximum of all
    earlier blocks from a small per-block table. No task has to hold a whole
    topic partition.
    """
    base = events.select("partition", "offset", "timestamp").withColumn(
        "_block", F.shiftright("offset", block_bits)
    )
    inside = Window.partitionBy("partition", "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    with_inside = base.withColumn("_in", F.max("timestamp").over(inside))
    blocks = base.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("partition", "_block", F.max("_bmax").over(before).alias("_prev"))
    seen = with_inside.join(prefix, ["partition", "_block"], "left").withColumn(
        "max_seen", F.greatest("_in", "_prev")
    )
    lag_us = F.unix_micros("max_seen") - F.unix_micros("timestamp")
    return seen.where(lag_us > delay_ms * 1000).select(
        "partition", "offset", "timestamp", "max_seen", F.floor(lag_us / 1000).cast("bigint").alias("lag_ms")
    )
