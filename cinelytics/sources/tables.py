"""Batch sources: raw CSV files, stored Parquet tables and ingested tables."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelytics import schemas
from cinelytics.config import table

# CSV options shared by readers and writers: RFC 4180 doubled quotes, and
# records that span lines inside quotes.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def read_catalog_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False
) -> DataFrame:
    """Catalog rows from a folder of headered CSV files, with declared types.

    A value that does not fit its type (such as ``N/A`` as a rating) becomes
    null instead of failing the job. ``schema`` replaces the declared schema
    (for files with more columns); ``infer`` asks Spark to infer types instead,
    at the cost of an extra pass over the files.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema or schemas.CATALOG).csv(path)


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the per-movie review files below ``path``, tagged with the file's
    base name in ``file_name``.

    Quoted fields may span lines and hold doubled quotes, so a record split by
    a line break inside a field stays one row. Columns are taken by the name in
    the header: further ones are left out, absent ones are null. All files must
    have the same header; one that differs fails the job. The file name comes from the file
    metadata, which is percent-encoded; ``+`` is protected before decoding so
    that it stays a plus sign.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    name = F.coalesce(F.try_url_decode(encoded), F.col("_metadata.file_name"))
    fields = [
        F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
        for c in ("username", "rating", "title", "review")
    ]
    return raw.select(name.alias("file_name"), *fields)


def read_meta_csv(spark: SparkSession, path: str) -> DataFrame:
    """The metadata table from headered CSV, with declared types."""
    return spark.read.options(**CSV_OPTIONS).schema(schemas.META).csv(path)


def read_rating_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless ratings log (user, movie id, rating, seconds) with a
    declared schema; a header line or a non-numeric field gives nulls there."""
    return spark.read.option("header", "false").schema(schemas.RATING_LOG).csv(path)


def _read_partitioned(
    spark: SparkSession, path: str, fmt: str, declared: StructType, partition: str, columns: StructType | None = None
) -> DataFrame:
    """A stored table with all its columns, the partition column typed as declared instead of guessed from folder names.

    With ``columns`` given, the table's folders are listed once, not twice. Spark would
    list each folder in a task of its own, which takes longer than the listing itself, so
    each core gets a few tasks with many folders.
    """
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing)
    spark.conf.set(listing, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return _load_partitioned(spark, path, fmt, declared, partition, columns)
    finally:
        spark.conf.set(listing, before)


def _load_partitioned(
    spark: SparkSession, path: str, fmt: str, declared: StructType, partition: str, columns: StructType | None
) -> DataFrame:
    try:
        stored = columns or (spark.read.format(fmt).load(path).schema if fmt != "csv" else declared)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored = declared  # a table without rows has no files to tell its columns
    others = StructType([f for f in stored if f.name != partition])
    return spark.read.format(fmt).schema(others.add(declared[partition])).load(path)


def read_stored_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ingested catalog, partitioned by year; ``year`` is read back last.

    A declared type keeps partition values as typed and lets a filter on year
    prune whole directories.
    """
    return _read_partitioned(spark, path, fmt, schemas.CATALOG, "year")


def read_stored_reviews(
    spark: SparkSession, path: str, fmt: str = "parquet", columns: StructType | None = None
) -> DataFrame:
    """The ingested reviews, partitioned by movie; ``movie`` stays text even for
    a movie named by digits only. A caller that knows the stored ``columns``
    spares a second listing of all folders."""
    return _read_partitioned(spark, path, fmt, schemas.REVIEWS, "movie", columns)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs stored as Parquet tables in one folder."""

    spark: SparkSession
    base: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table(self.base, name))

    @property
    def catalog(self) -> DataFrame:
        return self._read("movie_catalog")

    @property
    def reviews(self) -> DataFrame:
        return self._read("movie_reviews")

    @property
    def review_reposts(self) -> DataFrame:
        return self._read("review_reposts")

    @property
    def review_files(self) -> DataFrame:
        return self._read("review_files")

    @property
    def meta(self) -> DataFrame:
        return self._read("movie_meta")

    @property
    def rating_log(self) -> DataFrame:
        return self._read("rating_log")

    @property
    def events(self) -> DataFrame:
        return self.spark.read.schema(schemas.EVENT_ENVELOPE).parquet(table(self.base, "rating_events"))

    def events_path(self) -> str:
        return table(self.base, "rating_events")
