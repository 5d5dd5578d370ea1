"""Published rating events read back as a stream, and the command-line runner."""

import os

from pyspark.sql import functions as F

from cinelytics.__main__ import available, main
from cinelytics.plans import ingest
from cinelytics.sinks.stream import run_to_table
from cinelytics.sources.events import read_event_stream

from .conftest import data_root


def test_published_events_stream_back_decoded(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    log = spark.read.parquet(f"{tables}/rating_log.parquet")
    meta = spark.read.parquet(f"{tables}/movie_meta.parquet")
    built = ingest.build_rating_events(log, meta)
    folder = os.path.join(scratch, "topic")
    ingest.write_rating_events(built, folder)
    stream = ingest.decode_rating_events(read_event_stream(spark, folder))
    run_to_table(stream, os.path.join(scratch, "out"), os.path.join(scratch, "chk"))
    decoded = spark.read.parquet(os.path.join(scratch, "out"))
    assert decoded.count() == built.count()
    expected = ingest.enriched_ratings(log, meta).select(
        F.col("movie_id").alias("id"), F.col("user_id").cast("string").alias("user_id"), "rating",
        F.timestamp_seconds("rated_at").alias("timestamp"),
    )
    got = decoded.select("id", "user_id", "rating", "timestamp")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_cli_lists_and_runs_a_query(spark, scratch, capsys):
    assert "genre_avg_rating" in available() and "available" not in available()
    main(["--list"])
    assert "genre_review_stats" in capsys.readouterr().out
    out = os.path.join(scratch, "result")
    main(["genre_avg_rating", "--tables", os.path.join(data_root(), "sf0.001"), "--out", out, "--format", "json"])
    assert spark.read.json(out).count() > 0
