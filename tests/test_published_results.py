"""Reports and streams as read back from everything they are published to."""

import json
import os

import pytest

from cinelytics import jobs
from cinelytics.plans.indexing import publish_report
from cinelytics.sinks.bulk_index import read_bulk_index
from cinelytics.sinks.stream import StreamSinks, _write_batch
from cinelytics.streaming import jobs as stream_jobs
from cinelytics.streaming import queries

from .conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_report_replaces_its_folder_and_index(spark, scratch):
    # Made-up rows with nulls, a line break and a repeat.
    first = spark.createDataFrame([("a", 1.5), ("b\n ", None), (None, None), ("a", 1.5)], "name string, rating double")
    second = first.where("name = 'a'")
    for report in (first, second):
        published = publish_report(report, "ratings", scratch)
        assert rows(published) == rows(report) and published.schema == report.schema
        held = [json.loads(r.document) for r in read_bulk_index(spark, f"{scratch}/indexes", "ratings").collect()]
        assert sorted(((d["name"], d["rating"]) for d in held), key=repr) == rows(report)


def test_a_replayed_batch_adds_no_documents(spark, scratch):
    batch = spark.createDataFrame([("a", 1.5), ("a", 1.5)], "name string, rating double")  # made-up rows without an id
    sinks = StreamSinks(bulk_path=scratch, index_name="ratings", console=True)
    for batch_id in (0, 0, 1):
        _write_batch(sinks, batch, batch_id)
    assert read_bulk_index(spark, scratch, "ratings").count() == 4


@pytest.mark.parametrize("name", ["title_window_rating", "rating_deviation"])
def test_a_stream_reaches_folder_index_and_console(spark, scratch, name, capsys):
    tables = jobs.RawTables(spark, os.path.join(data_root(), "odd"))
    events = stream_jobs.decoded_stream(spark, tables.events_path())
    stream = queries.title_window_rating(events) if name == "title_window_rating" else queries.rating_deviation(events, tables.catalog)
    sinks = StreamSinks(parquet_path=f"{scratch}/out", bulk_path=f"{scratch}/indexes", console=True)
    for _ in range(2):  # the second run resumes and finds nothing new
        stream_jobs.start_published(stream, name, sinks, f"{scratch}/checkpoint", available_now=True).awaitTermination()
        stored = spark.read.parquet(f"{scratch}/out").count()
        assert stored == read_bulk_index(spark, f"{scratch}/indexes", name).count() > 0
    assert "|" in capsys.readouterr().out
