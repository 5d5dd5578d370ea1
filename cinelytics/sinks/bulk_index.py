"""Search-index documents as bulk files, from batch results and from streams.

The files hold the lines that a search engine's bulk interface takes: an action with
index and id, then the document. Tasks write files that nobody sees yet; the driver
then commits all of them at once by a small manifest. So a failed or repeated task adds
nothing, overwriting an index replaces it in one step, and a replayed micro-batch
replaces its own manifest. Files of replaced results stay in place and are no longer
listed.
"""

import io
import json
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamWriter, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FORMAT = "bulk_index"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class _Files:
    """Writing and committing the files of one index, for batches and streams alike."""

    def __init__(self, options: dict[str, str]):
        self.folder = f"{options['path'].rstrip('/')}/{options['index']}"
        self.index = options["index"]
        self.source = options.get("source", "")

    def write(self, iterator: Iterator[Row]) -> Written:
        first = next(iterator, None)
        if first is None:
            return Written(None)
        system, folder = _open(self.folder)
        system.create_dir(f"{folder}/data", recursive=True)
        path = f"{folder}/data/{uuid.uuid4().hex}.ndjson"
        with system.open_output_stream(path) as out:
            row: Row | None = first
            while row is not None:
                target = {"_index": self.index} | ({"_id": row.id} if row.id is not None else {})
                out.write(f"{json.dumps({'index': target}, ensure_ascii=False)}\n{row.document}\n".encode())
                row = next(iterator, None)
        return Written(path)

    def list_files(self, messages: list[Written | None], name: str, replaces: bool) -> None:
        system, folder = _open(self.folder)
        system.create_dir(f"{folder}/commits", recursive=True)
        manifest = {"at": time.time_ns(), "replaces": replaces, "files": [m.path for m in messages if m is not None and m.path]}
        staged = f"{folder}/commits/.{uuid.uuid4().hex}"
        with system.open_output_stream(staged) as out:
            out.write(json.dumps(manifest).encode())
        system.move(staged, f"{folder}/commits/{name}.json")

    def drop(self, messages: list[Written | None]) -> None:
        """Remove what the tasks of a failed write have left, and nothing else."""
        for message in messages:
            if message is not None and message.path:
                _open(self.folder)[0].delete_file(message.path)


class BatchWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str], overwrite: bool):
        self.files, self.overwrite = _Files(options), overwrite
        self.commit_name = options.get("commit") or uuid.uuid4().hex

    def write(self, iterator: Iterator[Row]) -> Written:
        return self.files.write(iterator)

    def commit(self, messages: list[Written | None]) -> None:
        self.files.list_files(messages, f"batch-{self.commit_name}", self.overwrite)

    def abort(self, messages: list[Written | None]) -> None:
        self.files.drop(messages)


class StreamWriter(DataSourceStreamWriter):
    def __init__(self, options: dict[str, str]):
        self.files = _Files(options)

    def write(self, iterator: Iterator[Row]) -> Written:
        return self.files.write(iterator)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self.files.list_files(messages, f"stream-{self.files.source}-{batchId}", False)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self.files.drop(messages)


class BulkFile(InputPartition):
    def __init__(self, path: str, at: int):
        self.path, self.at = path, at


class BulkReader(DataSourceReader):
    """Reads the committed documents, one partition per file."""

    def __init__(self, options: dict[str, str]):
        self.folder = f"{options['path'].rstrip('/')}/{options['index']}"

    def partitions(self) -> list[BulkFile]:
        system, folder = _open(self.folder)
        manifests = []
        for info in system.get_file_info(fs.FileSelector(f"{folder}/commits", allow_not_found=True)):
            if info.base_name.endswith(".json"):
                with system.open_input_stream(info.path) as data:
                    manifests.append(json.loads(data.read()))
        since = max((m["at"] for m in manifests if m["replaces"]), default=0)
        return [BulkFile(path, m["at"]) for m in manifests if m["at"] >= since for path in m["files"]]

    def read(self, partition: BulkFile | None) -> Iterator[tuple]:
        if partition is None:  # what Spark passes when there are no files
            return
        with _open(self.folder)[0].open_input_file(partition.path) as raw:
            data = io.BufferedReader(raw, 1 << 20)
            for line in data:
                yield json.loads(line)["index"].get("_id"), next(data).decode().rstrip("\n"), partition.at


class BulkIndexSource(DataSource):
    """``format("bulk_index")`` with options ``path`` (folder of all indexes), ``index``, and ``source`` for streams."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "id string, document string, at long"

    def reader(self, schema: StructType) -> BulkReader:
        return BulkReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options, overwrite)

    def streamWriter(self, schema: StructType, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options)


def documents(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """``(id, document)`` per row. The id is a digest of ``id_columns``; without any, the search engine gives one."""
    identity = F.sha2(F.to_json(F.struct(*id_columns), {"ignoreNullFields": "false"}), 256) if id_columns else F.lit(None).cast("string")
    return df.select(identity.alias("id"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("document"))


def write_bulk_index(
    df: DataFrame, folder: str, index: str, id_columns: Sequence[str] = (), mode: str = "overwrite", commit: str = ""
) -> None:
    """Write a result to ``index``; ``overwrite`` replaces the whole index, ``append`` adds to it.

    A write with the name of an earlier ``commit`` takes that one's place.
    """
    df.sparkSession.dataSource.register(BulkIndexSource)
    documents(df, id_columns).write.format(FORMAT).mode(mode).options(index=index, commit=commit).save(folder)


def start_bulk_index(df: DataFrame, folder: str, index: str, id_columns: Sequence[str], checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the output of a stream to ``index`` from a checkpoint; a replayed micro-batch adds nothing."""
    df.sparkSession.dataSource.register(BulkIndexSource)
    source = re.sub(r"\W+", "_", checkpoint)
    writer = documents(df, id_columns).writeStream.format(FORMAT).options(path=folder, index=index, source=source)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bulk_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """``(id, document)`` as a search engine holds them after taking in all files: the last document of each id."""
    spark.dataSource.register(BulkIndexSource)
    rows = spark.read.format(FORMAT).option("index", index).load(folder)
    last = Window.partitionBy("id").orderBy(F.desc("at"), "document")
    named = rows.where("id is not null").withColumn("n", F.row_number().over(last)).where("n = 1")
    return named.select("id", "document").union(rows.where("id is null").select("id", "document"))
