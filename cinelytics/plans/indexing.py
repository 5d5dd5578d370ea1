"""Publishing the results of reports and streams to search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.plans.suite import suite_reports
from cinelytics.sinks.batch import write_json
from cinelytics.sinks.bulk_index import read_bulk_index, start_bulk_index, write_bulk_index


def publish_report(report: DataFrame, name: str, folder: str) -> DataFrame:
    """Replace the JSON folder ``results/<name>`` and the search index ``name`` below ``folder``.

    The report is computed once; the index is written from the JSON rows, which are returned.
    """
    path = f"{folder}/results/{name}"
    write_json(report, path)
    published = report.sparkSession.read.schema(report.schema).json(path)
    write_bulk_index(published, f"{folder}/indexes", name)
    return published


def index_report_results(
    spark: SparkSession, catalog: DataFrame, reviews: DataFrame, streams: dict[str, tuple[DataFrame, tuple[str, ...]]], folder: str
) -> DataFrame:
    """Every report replaces the index of its name, and every stream appends to its own.

    ``catalog`` and ``reviews`` are the ingested tables, ``streams`` maps index
    names to a streaming result and the columns that identify its rows. Bulk
    files and checkpoints lie below ``folder``. Returns ``(index, id, document)``
    as read back from all indexes.
    """
    indexes = f"{folder}/indexes"
    for name, report in suite_reports(catalog, reviews).items():
        write_bulk_index(report, indexes, name)
    running = [start_bulk_index(df, indexes, name, ids, f"{folder}/checkpoints/{name}", available_now=True) for name, (df, ids) in streams.items()]
    for query in running:
        query.awaitTermination()
    result = None
    for name in [*suite_reports(catalog, reviews), *streams]:
        held = read_bulk_index(spark, indexes, name).select(F.lit(name).alias("index"), "id", "document")
        result = held if result is None else result.union(held)
    return result
