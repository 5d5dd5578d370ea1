"""Ratings per title and window, revised by late messages.

Each micro-batch adds a folder with a new version of every window that it changes, and
of every window that the watermark has just passed. ``passed`` marks the versions meant
for readers; the others keep the sums of windows that are still open. A batch reads only
what earlier batches have stored and replaces its own folders, so it can be replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.functions.payload import parse_payload, typed_payload_field
from cinelytics.operators.dedupe import keep_greatest
from cinelytics.operators.windows import flatten_window
from cinelytics.plans.event_reports import late_event_audit
from cinelytics.streaming.dedupe import copy_digest

SUMS = "window_start timestamp, window_end timestamp, original_title string, count bigint, rating_sum double, late bigint"
TABLES = {
    "versions": f"{SUMS}, passed boolean, batch_id bigint",
    "messages": "h1 bigint, h2 bigint, timestamp timestamp, batch_id bigint",
    "youngest": "partition int, timestamp timestamp, batch_id bigint",
}
GROUP = ["window_start", "window_end", "original_title"]


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{path}/{name}")


def _counted(batch: DataFrame, messages: DataFrame, youngest: DataFrame) -> DataFrame:
    """The batch's messages that are no copies of earlier ones, with ``late`` set on those sent long before an earlier arrival."""
    parsed = batch.select(*copy_digest(), "partition", "offset", "timestamp", parse_payload("value").alias("_p"))
    fields = parsed.select(
        "h1", "h2", F.struct("partition", "offset", "timestamp", *[typed_payload_field(F.col("_p"), c) for c in ("original_title", "rating")]).alias("m")
    )
    firsts = fields.groupBy("h1", "h2").agg(F.min("m").alias("m")).join(messages, ["h1", "h2"], "left_anti").select("h1", "h2", "m.*")
    # The youngest message so far stands before the whole batch.
    standing = youngest.groupBy("partition").agg(F.max("timestamp").alias("timestamp")).withColumn("offset", F.lit(-1).cast("bigint"))
    late = late_event_audit(batch.select("partition", "offset", "timestamp").unionByName(standing))
    return firsts.join(late.select("partition", "offset", F.lit(1).alias("late")), ["partition", "offset"], "left")


def _micros(time: str, bound) -> Column:
    return F.unix_micros(bound(time))


def follow_title_windows(
    envelope: DataFrame, path: str, checkpoint: str, size: str = "1 minute", delay_ms: int = 1000, available_now: bool = False
) -> StreamingQuery:
    """Keep the windows of a stream of raw messages below ``path``; resumes from ``checkpoint``.

    A window's first version for readers comes once a message is ``delay_ms`` younger
    than its end. Later messages count however late they are; resent copies never do.
    Offsets rise from batch to batch within a partition, as a topic gives them.
    """
    spark = envelope.sparkSession
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).drop("batch_id").write.mode("ignore").parquet(f"{path}/{name}/batch_id=-1")

    def revise(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = {name: _stored(session, path, name).where(F.col("batch_id") < batch_id) for name in TABLES}

        def store(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")

        batch = batch.persist()
        try:
            oldest, newest = batch.agg(_micros("timestamp", F.min), _micros("timestamp", F.max)).first()
            if oldest is None:
                return
            known = earlier["youngest"].agg(_micros("timestamp", F.max)).first()[0]
            passed_before = (oldest if known is None else known) - delay_ms * 1000
            passed_now = max(newest - delay_ms * 1000, passed_before)

            copies = earlier["messages"].where(F.col("timestamp") >= F.timestamp_micros(F.lit(oldest)))
            store(_counted(batch, copies, earlier["youngest"]), "messages")
            counted = session.read.parquet(f"{path}/messages/batch_id={batch_id}")
            changes = flatten_window(
                counted.groupBy(F.window("timestamp", size), "original_title").agg(
                    F.count("rating").alias("count"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"), F.count("late").alias("late")
                )
            )
            since = F.timestamp_micros(F.lit(min(oldest, passed_before)))
            standing = keep_greatest(earlier["versions"].where(F.col("window_end") > since), GROUP, [F.col("batch_id")])
            sums = ["count", "rating_sum", "late"]
            both = standing.select(*GROUP, *sums, F.lit(False).alias("changed")).unionByName(changes.withColumn("changed", F.lit(True)))
            merged = both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in sums], F.max("changed").alias("changed"))
            end = F.unix_micros("window_end")
            new = merged.where(F.col("changed") | ((end > passed_before) & (end <= passed_now)))
            store(new.select(*GROUP, *sums, (end <= passed_now).alias("passed")), "versions")
            store(batch.groupBy("partition").agg(F.max("timestamp").alias("timestamp")), "youngest")
        finally:
            batch.unpersist()

    writer = envelope.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def window_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version given out so far, numbered by the micro-batch that gave it."""
    return _stored(spark, path, "versions").where("passed").drop("passed")


def last_title_windows(spark: SparkSession, path: str) -> DataFrame:
    """The last state of every window, open ones included."""
    last = keep_greatest(_stored(spark, path, "versions"), GROUP, [F.col("batch_id")])
    return last.select(*GROUP, "count", F.try_divide("rating_sum", "count").alias("avg_rating"), "late")
