"""Search-index files: replacing, appending, replays and failures. All rows are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cinelytics.sinks.bulk_index import StreamWriter, read_bulk_index, start_bulk_index, write_bulk_index


def found(spark, folder, index="r"):
    return sorted((json.loads(r.document) for r in read_bulk_index(spark, folder, index).collect()), key=repr)


def test_overwriting_replaces_and_appending_adds(spark, scratch):
    first = spark.createDataFrame([("Drama\n\"é\"", 7.1), ("Action", None), ("Action", None)], "genre string, mean double")
    assert found(spark, scratch) == []
    write_bulk_index(first, scratch, "r")
    assert found(spark, scratch) == sorted([{"genre": "Drama\n\"é\"", "mean": 7.1}] + [{"genre": "Action", "mean": None}] * 2, key=repr)
    write_bulk_index(first.limit(1), scratch, "r", ["genre"])
    assert len(found(spark, scratch)) == 1
    write_bulk_index(first.withColumn("mean", F.lit(1.0)), scratch, "r", ["genre"], mode="append")
    assert found(spark, scratch) == [{"genre": "Action", "mean": 1.0}, {"genre": "Drama\n\"é\"", "mean": 1.0}]
    write_bulk_index(first.where("false"), scratch, "r")
    assert found(spark, scratch) == []


def test_a_failed_write_changes_nothing(spark, scratch):
    good = spark.range(100).selectExpr("id as n")
    write_bulk_index(good, scratch, "r")
    with pytest.raises(Exception, match="too far"):
        write_bulk_index(good.selectExpr("if(n = 99, raise_error('too far'), n) as n"), scratch, "r")
    assert len(found(spark, scratch)) == 100


def test_streams_append_each_batch_once(spark, scratch):
    source, index, checkpoint = (os.path.join(scratch, d) for d in ("in", "index", "checkpoint"))
    for part in range(2):
        spark.range(part * 10, part * 10 + 10).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long").parquet(source)
        start_bulk_index(stream, index, "s", [], checkpoint, available_now=True).awaitTermination()
        assert [d["id"] for d in sorted(found(spark, index, "s"), key=lambda d: d["id"])] == list(range(part * 10 + 10))
    # The same micro-batch committed again, as after a driver that was lost before it noted the first commit.
    manifest = next(f for f in os.listdir(f"{index}/s/commits") if f.endswith("-1.json"))
    writer = StreamWriter({"path": index, "index": "s", "source": manifest.removeprefix("stream-").removesuffix("-1.json")})
    row = spark.createDataFrame([(None, '{"id": 10}')], "id string, document string").first()
    writer.commit([writer.write(iter([row]))], 1)
    assert len(found(spark, index, "s")) == 11
