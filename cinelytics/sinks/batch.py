"""Batch sinks: partitioned tables, JSON result folders and a search index."""

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.sources.tables import CSV_OPTIONS

# Spark data source name of the Elasticsearch connector; the connector jar must
# be on the classpath for index writes.
INDEX_FORMAT = "org.elasticsearch.spark.sql"


@dataclass(frozen=True)
class IndexTarget:
    """Connection settings of a search index cluster.

    Credentials are passed by the caller; none is built in.
    """

    nodes: str
    port: str = "9200"
    user: str | None = None
    password: str | None = None
    retry_wait: str = "10s"
    extra: dict[str, str] = field(default_factory=dict)
    data_source: str = INDEX_FORMAT

    def options(self) -> dict[str, str]:
        opts = {
            "es.nodes": self.nodes,
            "es.port": self.port,
            "es.index.auto.create": "true",
            "es.batch.write.retry.wait": self.retry_wait,
        }
        if self.user is not None:
            opts["es.net.http.auth.user"] = self.user
        if self.password is not None:
            opts["es.net.http.auth.pass"] = self.password
        opts.update(self.extra)
        return opts


def _laid_out(df: DataFrame, partition_by: str) -> DataFrame:
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != partition_by])
    return df.repartitionByRange(F.col(partition_by), spread).sortWithinPartitions(partition_by)


def _local_path(spark: SparkSession, path: str) -> str | None:
    """The path on a local or mounted disk that Spark takes ``path`` for; None if it lies in another store."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(named).toUri().getPath() if system.getUri().getScheme() == "file" else None


def write_many_folders(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``, one folder per value of the text column ``partition_by``.

    The result is laid out as by :func:`write_partitioned`. It is meant for columns with
    very many values: on a disk, Spark's writer starts a program for each new folder and
    file to set its permissions, which takes far longer than the few rows of a folder. So
    tasks write such files through Arrow. A file gets its name when it is complete, and
    the same name if its task runs again. Other stores are left to Spark's writer.
    """
    root = _local_path(df.sparkSession, path)
    if root is None:
        return write_partitioned(df, path, partition_by)
    nothing = df.limit(0).write.partitionBy(partition_by)
    nothing.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)

    def write_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        folder = staged = writer = None

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(staged, f"{folder}/{file_name}")

        for batch in batches:
            values = pc.run_end_encode(batch.column(partition_by))
            rows, start = batch.drop_columns([partition_by]), 0
            for value, end in zip(values.values.to_pylist(), values.run_ends.to_pylist()):
                # Characters that Spark writes as %XX in folder names, and its name for a missing value.
                name = re.sub(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda c: f"%{ord(c[0]):02X}", value or "") or "__HIVE_DEFAULT_PARTITION__"
                if f"{root}/{partition_by}={name}" != folder:
                    finish()
                    folder = f"{root}/{partition_by}={name}"
                    os.makedirs(folder, exist_ok=True)
                    staged = f"{folder}/.{uuid.uuid4().hex}"
                    writer = pq.ParquetWriter(staged, rows.schema)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield from ()

    _laid_out(df, partition_by).mapInArrow(write_rows, "done boolean").write.format("noop").mode("overwrite").save()
    nothing.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, fmt: str = "parquet", keep_others: bool = False
) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of
    ``partition_by``.

    Rows are range-partitioned on the partition column and a row hash first, so
    each task writes few folders and a value holding a third of all rows is
    still split across several tasks and files. With ``keep_others``, only the
    folders of values that occur in ``df`` are replaced.
    """
    writer = _laid_out(df, partition_by).write.mode("overwrite").partitionBy(partition_by).format(fmt)
    writer = writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace the JSON-lines result folder at ``path``."""
    df.write.mode("overwrite").json(path)


def write_index(df: DataFrame, index: str, target: IndexTarget, mode: str = "overwrite", id_column: str | None = None) -> None:
    """Write ``df`` to search index ``index``; ``overwrite`` replaces it.

    ``id_column`` names a column used as the document id, which makes a
    repeated write replace documents instead of adding copies.
    """
    writer = df.write.format(target.data_source).mode(mode).options(**target.options())
    if id_column is not None:
        writer = writer.option("es.mapping.id", id_column)
    writer.save(index)


def publish(
    df: DataFrame,
    name: str,
    json_root: str | None = None,
    index: IndexTarget | None = None,
    preview_rows: int = 0,
) -> DataFrame:
    """Send one report result to its sinks: a console preview, the JSON folder
    ``<json_root>/<name>`` and the search index ``name``.

    The result is persisted while it is written, so several sinks do not
    recompute the report.
    """
    df = df.persist()
    try:
        if preview_rows:
            df.show(preview_rows, truncate=False)
        if json_root is not None:
            write_json(df, f"{json_root.rstrip('/')}/{name}")
        if index is not None:
            write_index(df, name, index)
    finally:
        df.unpersist()
    return df
