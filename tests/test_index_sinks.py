"""Search-index writers, checked against a stand-in data source that records
the options and rows it receives."""

import glob
import json
import os
import uuid

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cinelytics.sinks.batch import IndexTarget, publish
from cinelytics.sinks.stream import StreamSinks, _write_batch


class _RecordingWriter(DataSourceWriter):
    def __init__(self, options, overwrite):
        self.options = dict(options)
        self.overwrite = overwrite

    def write(self, iterator):
        folder = os.path.join(self.options["record_to"], self.options["path"])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{uuid.uuid4().hex}.json"), "w") as f:
            json.dump({"options": self.options, "overwrite": self.overwrite,
                       "rows": [r.asDict() for r in iterator]}, f, default=str)
        return WriterCommitMessage()


class RecordingIndex(DataSource):
    @classmethod
    def name(cls):
        return "recording_index"

    def writer(self, schema, overwrite):
        return _RecordingWriter(self.options, overwrite)


def _records(folder, index):
    out = []
    for path in glob.glob(os.path.join(folder, index, "*.json")):
        with open(path) as f:
            out.append(json.load(f))
    return out


def test_publish_writes_folder_and_index(spark, scratch):
    spark.dataSource.register(RecordingIndex)
    # Made-up connection settings for the stand-in index.
    target = IndexTarget(nodes="http://index.example", user="writer", password="not-a-secret",
                         extra={"record_to": scratch}, data_source="recording_index")
    df = spark.createDataFrame([("Drama", 7.1), ("Action", 6.0)], "genre string, avg_rating double")
    publish(df, "genre_avg_rating", json_root=os.path.join(scratch, "results"), index=target)
    assert spark.read.json(os.path.join(scratch, "results", "genre_avg_rating")).count() == 2
    recs = [r for r in _records(scratch, "genre_avg_rating") if r["rows"]]
    assert sum(len(r["rows"]) for r in recs) == 2
    opts = recs[0]["options"]
    assert opts["es.nodes"] == "http://index.example" and opts["es.index.auto.create"] == "true"
    assert opts["es.net.http.auth.user"] == "writer"
    assert all(r["overwrite"] for r in recs)


def test_stream_batches_carry_stable_document_ids(spark, scratch):
    spark.dataSource.register(RecordingIndex)
    target = IndexTarget(nodes="http://index.example", extra={"record_to": scratch}, data_source="recording_index")
    sinks = StreamSinks(parquet_path=os.path.join(scratch, "out"), index=target, index_name="title_window_rating",
                        id_columns=("window_start", "original_title"))
    batch = spark.createDataFrame([("2026-01-01 00:00:00", "A", 3)], "window_start string, original_title string, count int")
    _write_batch(sinks, batch, 0)
    _write_batch(sinks, batch, 0)
    recs = [r for r in _records(scratch, "title_window_rating") if r["rows"]]
    ids = {row["_doc_id"] for r in recs for row in r["rows"]}
    assert len(ids) == 1
    assert recs[0]["options"]["es.mapping.id"] == "_doc_id"
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 1
