"""Web archives (WARC): written with Spark's text writer, read by a data source of their own.

The reader plans one partition per file. Spark hands it predicates on record
headers; it parses the headers of a record first and jumps over the payload when
the record or its payload is not wanted.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from cinelytics.llm.bloom import bloom_blocks, with_possible
from cinelytics.llm.text import stored
from cinelytics.operators.joins import salted_join

LINE = "\r\n"
#: Columns that predicates can be pushed down on, and the headers they come from.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class WarcFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, EqualTo):
                self.filters.append((HEADERS[name], "in", (f.value,)))
            elif name in HEADERS and isinstance(f, In):
                self.filters.append((HEADERS[name], "in", tuple(f.value)))
            elif name in HEADERS and isinstance(f, StringStartsWith):
                self.filters.append((HEADERS[name], "starts", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        system, root = _open_folder(self.path)
        if system.get_file_info(root).type == fs.FileType.File:
            return [WarcFile(root)]
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return [WarcFile(f.path) for f in found if f.is_file and f.size and f.base_name[0] not in "._"]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for header, kind, values in self.filters:
            value = headers.get(header)
            if value is None or not (value in values if kind == "in" else value.startswith(values)):
                return False
        return True

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # what Spark passes when there are no files
            return
        system, _ = _open_folder(self.path)
        with system.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            while first := stream.readline():
                if not first.strip():
                    continue  # blank lines end a record
                if not first.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: no record starts at {first[:40]!r}")
                headers = _headers(stream)
                length = int(headers["Content-Length"])
                if not self._wanted(headers):
                    stream.seek(length, io.SEEK_CUR)
                    continue
                payload = None
                if self.payload:
                    payload = stream.read(length)
                    if headers.get("Content-Type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                else:
                    stream.seek(length, io.SEEK_CUR)
                yield (*(headers.get(h) for h in HEADERS.values()), headers, payload)


def _headers(stream) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8").partition(":")
        headers[name.strip()] = value.strip()
    return headers


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``; option ``payload`` set to false leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", headers map<string,string>, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below ``path``, a file or folder that Arrow's file systems can open.

    Turns on predicate pushdown for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.coalesce(page_id.cast("string"), F.lit("none")))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_pages(pages: DataFrame, path: str, date: str, least_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to compressed WARC files in ``path``.

    Of pages with the same payload of at least ``least_bytes`` bytes, that with
    the smallest page_id is a response record and the others revisit it; all
    other pages are responses. A null html is an empty payload, a null url an
    empty address. Pages without an id revisit one that has one; rows that
    repeat the smallest id are responses too. ``date`` is the capture time of
    all records, as in 2024-01-31T00:00:00Z.
    """
    html = F.coalesce("html", F.lit(""))
    described = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"),
        F.sha2(html, 256).alias("digest"),
    )
    described = described.withColumn("copy_key", F.when(F.col("bytes") >= least_bytes, F.col("digest")))
    copied = stored(
        described.where("copy_key is not null")
        .groupBy("copy_key")
        .agg(F.min("page_id").alias("source"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and source is not null")
        .select("copy_key", "source"),
        "copied_pages",
    )
    # Pages that surely have no copy are written from where they are.
    seen = with_possible(described, "copy_key", bloom_blocks(copied, "copy_key"))
    linked = salted_join(seen.where("possible"), copied, ["copy_key"], "left", ["page_id"]).unionByName(
        seen.where("not possible").withColumn("source", F.lit(None).cast(copied.schema["source"].dataType))
    )
    revisit = F.col("source").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("source"))
    http = F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}")
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    lines = [
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", _record_id(F.col("source")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, header("Page-Refers-To", F.col("source"))),
        header("Page-ID", F.col("page_id")),
        header("Payload-Length", F.col("bytes")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(body)),
    ]
    record = F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), body)
    linked.select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record that :func:`write_pages` wrote: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of responses are taken from the payload as read. Revisits
    have no payload of their own; theirs come from the headers.
    """
    responses = read_warc(spark, path).where("record_type = 'response'")
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")

    def number(header: str) -> Column:
        return F.col("headers")[header].cast("long")

    return responses.select(
        number("Page-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.select(
            number("Page-ID"), number("Payload-Length"), F.substring_index("payload_digest", ":", -1), "record_type", number("Page-Refers-To")
        )
    )
