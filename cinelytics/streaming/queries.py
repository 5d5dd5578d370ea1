"""Event-time queries over decoded rating events.

Each function works on a streaming DataFrame (with a watermark, so append mode
emits each window once, after the watermark passes its end) and on a batch
DataFrame alike.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.payload import parse_object_list
from cinelytics.operators.windows import flatten_window

WATERMARK_DELAY = "1 second"


def _watermarked(events: DataFrame, delay: str | None) -> DataFrame:
    return events.withWatermark("timestamp", delay) if delay else events


def rating_deviation(events: DataFrame, catalog: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Each live rating beside the catalog rating of every catalog row with the
    same title; ``YES`` when they differ by more than ``threshold``.

    A stateless stream-static left join: unmatched events keep one row with a
    null name. Ratings are compared as given, without rescaling.
    """
    ratings = events.select("original_title", F.col("rating").alias("stream_rating"))
    static = catalog.select(F.col("name"), F.col("rating").alias("batch_rating")).where(F.col("name").isNotNull())
    joined = ratings.join(static, ratings["original_title"] == static["name"], "left")
    different = F.when(F.abs(F.col("batch_rating") - F.col("stream_rating")) > threshold, "YES").otherwise("NO")
    return joined.select("name", "batch_rating", "stream_rating", different.alias("different"))


def user_window_rating(events: DataFrame, size: str = "5 seconds", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Mean rating per user in tumbling event-time windows."""
    agg = (
        _watermarked(events, delay)
        .groupBy(F.window("timestamp", size), "user_id")
        .agg(F.avg("rating").alias("avg_rating"))
    )
    return flatten_window(agg)


def title_window_rating(events: DataFrame, size: str = "1 minute", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Count and mean of non-null ratings per title in tumbling windows."""
    agg = (
        _watermarked(events, delay)
        .groupBy(F.window("timestamp", size), "original_title")
        .agg(F.count("rating").alias("count"), F.avg("rating").alias("avg_rating"))
    )
    return flatten_window(agg)


def genre_window_rating(events: DataFrame, size: str = "5 seconds", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Mean rating per metadata genre name in tumbling windows.

    Each genre object of a message gives one row (a name listed twice counts
    twice); names keep spaces and case.
    """
    rows = _watermarked(events, delay).select(
        "timestamp", "rating", F.explode(parse_object_list("genres")).alias("obj")
    )
    agg = (
        rows.select("timestamp", "rating", F.col("obj").getItem("name").alias("name"))
        .groupBy(F.window("timestamp", size), "name")
        .agg(F.avg("rating").alias("avg_rating"))
    )
    return flatten_window(agg)


def title_sliding_window_rating(
    events: DataFrame, size: str = "1 minute", slide: str = "10 seconds", delay: str | None = WATERMARK_DELAY
) -> DataFrame:
    """Count and mean of non-null ratings per title in sliding windows."""
    agg = (
        _watermarked(events, delay)
        .groupBy(F.window("timestamp", size, slide), "original_title")
        .agg(F.count("rating").alias("count"), F.avg("rating").alias("avg_rating"))
    )
    return flatten_window(agg)


def approx_window_distinct_users(
    events: DataFrame, size: str = "1 minute", delay: str | None = WATERMARK_DELAY, relative_error: float = 0.01
) -> DataFrame:
    """Messages and estimated distinct users per window (HyperLogLog++ state)."""
    agg = (
        _watermarked(events, delay)
        .groupBy(F.window("timestamp", size))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.approx_count_distinct("user_id", relative_error).alias("users"),
        )
    )
    return flatten_window(agg)


def event_catalog_match_rate(
    events: DataFrame, catalog: DataFrame, size: str = "1 minute", delay: str | None = WATERMARK_DELAY
) -> DataFrame:
    """Share of messages per window whose title is a catalog name.

    Catalog names are made distinct first, so the stream-static join never
    multiplies messages.
    """
    names = catalog.select(F.col("name").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    stream = _watermarked(events, delay).select("timestamp", "original_title")
    joined = stream.join(names, stream["original_title"] == names["_name"], "left")
    agg = joined.groupBy(F.window("timestamp", size)).agg(
        F.count(F.lit(1)).alias("messages"), F.count("_name").alias("matched")
    )
    return flatten_window(agg).withColumn("match_rate", F.col("matched") / F.col("messages"))


def user_rating_sessions(events: DataFrame, gap_seconds: int = 30, delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Each user's ratings grouped into sessions split by ``gap_seconds`` of
    silence; ``session_end`` is the last message plus the gap.

    Spark merges a message into a session when it starts at or before the
    session's end; a gap one microsecond shorter makes a message exactly
    ``gap_seconds`` after the previous one open a new session.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    agg = (
        _watermarked(events, delay)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.session_window("timestamp", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("events"), F.avg("rating").alias("avg_rating"))
    )
    return agg.select(
        "user_id",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "events",
        "avg_rating",
    )


def window_title_counts(events: DataFrame, size: str = "1 minute", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Non-null rating count per titled message group and window; the input of
    :func:`rank_window_titles`."""
    agg = (
        _watermarked(events, delay)
        .where(F.col("original_title").isNotNull())
        .groupBy(F.window("timestamp", size), "original_title")
        .agg(F.count("rating").alias("count"))
    )
    return flatten_window(agg)


def rank_window_titles(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-rated titles of each closed window (a batch step: each
    micro-batch of closed windows is complete, so it is ranked on its own)."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("original_title").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "window_start", "window_end", "rank", "original_title", "count"
    )


def top_earning_titles(events: DataFrame, k: int = 5, size: str | None = "5 seconds") -> DataFrame:
    """The ``k`` (window, title) groups with the highest revenue-to-budget
    percentage over all events, no lateness cut.

    On a stream this runs in complete mode and re-ranks the whole state on
    every trigger. ``size=None`` groups by title alone, which bounds the state
    by the number of titles.
    """
    keys = [F.window("timestamp", size).alias("window"), F.col("original_title")] if size else [F.col("original_title")]
    agg = events.groupBy(*keys).agg(F.avg("budget").alias("b"), F.avg("revenue").alias("r"))
    earning = F.when((F.col("b") != 0) & F.col("r").isNotNull(), F.col("r") / F.col("b") * 100)
    ranked = agg.select("*", earning.alias("e"))
    order = [F.col("e").desc_nulls_last(), F.col("original_title").asc_nulls_first()]
    if size:
        order.append(F.col("window.start").asc())
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.col("original_title").alias("title"),
        F.col("b").try_cast("bigint").alias("budget"),
        F.col("r").try_cast("bigint").alias("revenue"),
        F.col("e").try_cast("bigint").alias("earning_percentage"),
    )


def title_running_totals(events: DataFrame) -> DataFrame:
    """Running count and mean of ratings per title since the stream began;
    complete or update mode re-emits the totals on every trigger."""
    return events.groupBy("original_title").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.max("timestamp").alias("last_seen"),
    )
