"""Streaming jobs: a query over the rating stream, checkpointed, with sinks.

``run_*`` functions process everything the source holds (``availableNow``) into
a fresh folder below the cluster's shared checkpoint folder and return the
stored result as a batch DataFrame. ``start_*`` functions start the same query
as a long-running job with caller-chosen sinks and checkpoint.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.config import fresh_dir
from cinelytics.plans.ingest import decode_rating_events
from cinelytics.sinks.stream import StreamSinks, publish_stream, run_to_table
from cinelytics.sources.events import read_event_stream
from cinelytics.streaming import current_ratings, queries, window_corrections
from cinelytics.streaming.dedupe import dedupe_rating_events
from cinelytics.streaming.rapid_raters import rapid_rater_alerts

# Columns that identify one output row of each query, used as document ids so
# a replayed micro-batch replaces its own documents in the search index.
ROW_IDS = {
    "user_window_rating": ("window_start", "user_id"),
    "title_window_rating": ("window_start", "original_title"),
    "genre_window_rating": ("window_start", "name"),
}


def decoded_stream(spark: SparkSession, events_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded rating events, as a stream from the stored message files."""
    return decode_rating_events(read_event_stream(spark, events_path, max_files_per_trigger))


def _run_append(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    work = fresh_dir(spark, f"streams/{name}")
    run_to_table(stream, f"{work}/out", f"{work}/checkpoint", "append")
    return spark.read.parquet(f"{work}/out")


def _run_per_batch(
    spark: SparkSession,
    name: str,
    stream: DataFrame,
    output_mode: str,
    step: Callable[[DataFrame], DataFrame] | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Run with a foreachBatch writer: every micro-batch, after an optional
    batch ``step``, replaces its own ``batch_id=N`` folder, so a replay never
    duplicates rows. ``latest_only`` returns the last batch (complete mode)."""
    work = fresh_dir(spark, f"streams/{name}")
    out = f"{work}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        result = step(batch) if step is not None else batch
        result.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(out)
    return _last_batch(stored) if latest_only else stored.drop("batch_id")


def _last_batch(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).scalar()).drop("batch_id")


def _run_published(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    """Run into a Parquet folder, the bulk files of index ``name`` and the console, side by side in one fresh folder."""
    work = fresh_dir(spark, f"streams/{name}")
    sinks = StreamSinks(parquet_path=f"{work}/out", bulk_path=f"{work}/indexes", console=True)
    start_published(stream, name, sinks, f"{work}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def run_rating_deviation(spark: SparkSession, events_path: str, catalog: DataFrame) -> DataFrame:
    return _run_published(spark, "rating_deviation", queries.rating_deviation(decoded_stream(spark, events_path), catalog))


def run_user_window_rating(spark: SparkSession, events_path: str) -> DataFrame:
    return _run_published(spark, "user_window_rating", queries.user_window_rating(decoded_stream(spark, events_path)))


def run_title_window_rating(spark: SparkSession, events_path: str) -> DataFrame:
    return _run_published(spark, "title_window_rating", queries.title_window_rating(decoded_stream(spark, events_path)))


def run_genre_window_rating(spark: SparkSession, events_path: str) -> DataFrame:
    return _run_published(spark, "genre_window_rating", queries.genre_window_rating(decoded_stream(spark, events_path)))


def run_title_sliding_window_rating(spark: SparkSession, events_path: str) -> DataFrame:
    stream = queries.title_sliding_window_rating(decoded_stream(spark, events_path))
    return _run_append(spark, "title_sliding_window_rating", stream)


def run_approx_window_distinct_users(spark: SparkSession, events_path: str) -> DataFrame:
    stream = queries.approx_window_distinct_users(decoded_stream(spark, events_path))
    return _run_append(spark, "approx_window_distinct_users", stream)


def run_event_catalog_match_rate(spark: SparkSession, events_path: str, catalog: DataFrame) -> DataFrame:
    stream = queries.event_catalog_match_rate(decoded_stream(spark, events_path), catalog)
    return _run_append(spark, "event_catalog_match_rate", stream)


def run_user_rating_sessions(spark: SparkSession, events_path: str) -> DataFrame:
    stream = queries.user_rating_sessions(decoded_stream(spark, events_path))
    return _run_append(spark, "user_rating_sessions", stream)


def run_window_top_titles(spark: SparkSession, events_path: str, k: int = 3) -> DataFrame:
    counts = queries.window_title_counts(decoded_stream(spark, events_path))
    return _run_per_batch(spark, "window_top_titles", counts, "append", lambda b: queries.rank_window_titles(b, k))


def run_top_earning_titles(spark: SparkSession, events_path: str, k: int = 5) -> DataFrame:
    """The last top ``k``; each trigger prints the whole list anew."""
    work = fresh_dir(spark, "streams/top_earning_titles")
    stream = queries.top_earning_titles(decoded_stream(spark, events_path), k)
    sinks = StreamSinks(parquet_path=f"{work}/out", console=True)
    start_published(stream, "top_earning_titles", sinks, f"{work}/checkpoint", "complete", available_now=True).awaitTermination()
    return _last_batch(spark.read.parquet(f"{work}/out"))


def run_title_earning_leaderboard(spark: SparkSession, events_path: str, k: int = 5) -> DataFrame:
    """The ``k`` titles with the highest revenue-to-budget percentage over all
    events; state holds one row per title, however long the stream runs."""
    stream = queries.top_earning_titles(decoded_stream(spark, events_path), k, size=None)
    return _run_per_batch(spark, "title_earning_leaderboard", stream, "complete", latest_only=True)


def run_title_running_totals(spark: SparkSession, events_path: str) -> DataFrame:
    stream = queries.title_running_totals(decoded_stream(spark, events_path))
    return _run_per_batch(spark, "title_running_totals", stream, "complete", latest_only=True)


def run_dedupe_rating_events(spark: SparkSession, events_path: str) -> DataFrame:
    stream = dedupe_rating_events(read_event_stream(spark, events_path))
    return _run_append(spark, "dedupe_rating_events", stream)


def run_rapid_rater_alerts(spark: SparkSession, events_path: str) -> DataFrame:
    return _run_append(spark, "rapid_rater_alerts", rapid_rater_alerts(decoded_stream(spark, events_path)))


def run_current_ratings(spark: SparkSession, log: DataFrame, events_path: str) -> DataFrame:
    """Present ratings: the log first, then every message of the stream."""
    work = fresh_dir(spark, "streams/current_ratings")
    current_ratings.start_current_ratings(current_ratings.ratings_of_log(log), f"{work}/ratings")
    events = decoded_stream(spark, events_path)
    current_ratings.follow_ratings(events, f"{work}/ratings", f"{work}/checkpoint", available_now=True).awaitTermination()
    return current_ratings.read_current_ratings(spark, f"{work}/ratings")


def run_title_window_corrections(spark: SparkSession, events_path: str) -> DataFrame:
    work = fresh_dir(spark, "streams/title_window_corrections")
    messages = read_event_stream(spark, events_path)
    window_corrections.follow_title_windows(messages, f"{work}/windows", f"{work}/checkpoint", available_now=True).awaitTermination()
    return window_corrections.last_title_windows(spark, f"{work}/windows")


def archive_rating_events(
    spark: SparkSession,
    events_path: str,
    archive_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land decoded rating events in a Parquet table, late ones included.

    The file sink commits each micro-batch through its metadata log and the
    source offsets live in ``checkpoint``, so stopping and restarting any number
    of times stores each message exactly once. Returns the streaming query.
    """
    stream = decoded_stream(spark, events_path, max_files_per_trigger)
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_archive_rating_events(spark: SparkSession, events_path: str) -> DataFrame:
    work = fresh_dir(spark, "streams/archive_rating_events")
    archive_rating_events(spark, events_path, f"{work}/archive", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/archive")


def start_published(
    stream: DataFrame,
    name: str,
    sinks: StreamSinks,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
):
    """Start a query that writes each micro-batch to all ``sinks`` (Parquet
    folder, search index, console) from one checkpoint. The index is called
    ``name`` unless the sinks say otherwise."""
    ids = sinks.id_columns or ROW_IDS.get(name, ())
    sinks = replace(sinks, index_name=sinks.index_name or name, id_columns=ids)
    return publish_stream(stream, sinks, checkpoint, output_mode, available_now, query_name=name)
