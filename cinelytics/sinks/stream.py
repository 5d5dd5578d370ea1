"""Streaming sinks that survive restarts without duplicating output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.sinks.batch import IndexTarget
from cinelytics.sinks.bulk_index import write_bulk_index


@dataclass(frozen=True)
class StreamSinks:
    """Where a streaming result goes.

    ``parquet_path`` receives one sub-folder per micro-batch id, replaced when
    a batch is replayed after a failure, so a restart never stores rows twice.
    ``index`` receives documents whose id is built from ``id_columns``, so a
    replayed batch overwrites its own documents. ``bulk_path`` receives the same
    documents as bulk files. ``console`` prints the first rows of each batch.
    """

    parquet_path: str | None = None
    index: IndexTarget | None = None
    index_name: str | None = None
    id_columns: tuple[str, ...] = ()
    console: bool = False
    bulk_path: str | None = None


def _write_batch(sinks: StreamSinks, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    try:
        if sinks.console:
            batch.show(20, truncate=False)
        if sinks.parquet_path is not None:
            batch.write.mode("overwrite").parquet(f"{sinks.parquet_path.rstrip('/')}/batch_id={batch_id}")
        if sinks.bulk_path is not None:
            write_bulk_index(batch, sinks.bulk_path, sinks.index_name, sinks.id_columns, "append", f"stream-{batch_id}")
        if sinks.index is not None:
            docs = batch
            options = sinks.index.options()
            if sinks.id_columns:
                doc_id = F.sha2(F.to_json(F.struct(*sinks.id_columns)), 256)
                docs = batch.withColumn("_doc_id", doc_id)
                options.update({"es.mapping.id": "_doc_id", "es.mapping.exclude": "_doc_id"})
            docs.write.format(sinks.index.data_source).mode("append").options(**options).save(sinks.index_name)
    finally:
        batch.unpersist()


def publish_stream(
    df: DataFrame,
    sinks: StreamSinks,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start one streaming query that writes every micro-batch to all sinks.

    One query with one checkpoint keeps the sinks consistent: they see the same
    batches, and after a stop the query resumes from the checkpoint.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: _write_batch(sinks, batch, batch_id))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available in ``df``'s sources into a Parquet table at
    ``path`` and stop.

    In append mode the file sink commits each batch through its metadata log,
    so a restart from ``checkpoint`` never stores a row twice. Other modes go
    through :func:`publish_stream`, one folder per batch id.
    """
    if output_mode == "append":
        query = (
            df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    else:
        query = publish_stream(df, StreamSinks(parquet_path=path), checkpoint, output_mode, available_now=True)
    query.awaitTermination()
    return query
