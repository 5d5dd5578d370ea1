"""The rating topic, read from Kafka or from files holding the same envelope."""

import os

from pyspark.sql import DataFrame, SparkSession

from cinelytics.schemas import EVENT_ENVELOPE


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All stored rating messages of a Parquet table or folder, as a batch."""
    return spark.read.schema(EVENT_ENVELOPE).parquet(path)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating messages as a stream from Parquet files with the envelope schema.

    ``path`` may be a folder that receives new files, or a single stored file;
    a file is watched through a pattern on its own name.
    """
    reader = spark.readStream.schema(EVENT_ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not path.endswith("/"):
        parent = os.path.dirname(path) or "."
        return reader.option("basePath", parent).parquet(path + "*")
    return reader.parquet(path)


def read_kafka_events(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "movies",
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rating messages as a stream from a Kafka topic.

    Needs the Spark Kafka connector on the classpath. The source yields the same
    envelope columns as the file form.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in EVENT_ENVELOPE.fields])
