"""Each user's present rating of every movie, kept up to date by the live messages.

The stored ratings are layers: the ratings log first, then one layer per micro-batch.
The youngest rating of a user and movie counts, in whatever layer it lies. So a late
or repeated message changes nothing, and a replayed batch replaces its own layer. To
merge many layers into one, start a new store from what :func:`read_current_ratings` returns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.operators.dedupe import keep_greatest

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_time timestamp"


def youngest_ratings(ratings: DataFrame) -> DataFrame:
    """Per user and movie the rating with the latest time, then the greatest; incomplete rows are left out."""
    complete = ratings.select("user_id", "movie_id", "rating", "rated_time").dropna()  # drops NaN as well
    return keep_greatest(complete, ["user_id", "movie_id"], [F.col("rated_time")])


def ratings_of_log(log: DataFrame) -> DataFrame:
    return log.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_time"))


def ratings_of_messages(events: DataFrame) -> DataFrame:
    """Ratings from decoded messages; a user that is not a whole number in ASCII digits gives null."""
    user = F.when(F.col("user_id").rlike(r"^[0-9]+\z"), F.col("user_id").try_cast("bigint"))
    return events.select(user.alias("user_id"), F.col("id").alias("movie_id"), "rating", F.col("timestamp").alias("rated_time"))


def start_current_ratings(ratings: DataFrame, path: str) -> None:
    """Start a store in the new folder ``path`` from ratings with their times."""
    youngest_ratings(ratings).write.parquet(f"{path}/batch_id=-1")


def follow_ratings(events: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add every micro-batch of a stream of decoded messages to the store; resumes from ``checkpoint``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        youngest_ratings(ratings_of_messages(batch)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current_ratings(spark: SparkSession, path: str) -> DataFrame:
    return youngest_ratings(spark.read.schema(RATINGS).parquet(path))
