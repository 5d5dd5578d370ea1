"""Streams read from files one micro-batch at a time: late rows, open windows,
restarts and replayed batches."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelytics.plans import ingest
from cinelytics.schemas import CATALOG
from cinelytics.sinks.stream import run_to_table
from cinelytics.sources.events import read_event_stream
from cinelytics.streaming import queries
from cinelytics.streaming.dedupe import dedupe_rating_events
from cinelytics.streaming.jobs import archive_rating_events

ACTION_SF = "[{'id': 1, 'name': 'Action'}, {'id': 2, 'name': 'Science Fiction'}]"
DRAMA = "[{'id': 3, 'name': 'Drama'}]"

# (batch, seconds since the epoch, user, title, rating, budget, revenue, genres)
EVENTS = [
    (1, 1, "u1", "Alpha", 4.0, 100, 250, ACTION_SF),
    (1, 4, "u1", "Alpha", 5.0, 100, 250, ACTION_SF),
    (2, 6, "u1", "Beta: Two", 5.0, 0, 10, DRAMA),
    (3, 8, "u2", "Unknown", 3.0, 1000000000, 3000000000, None),
    (4, 2, "u1", "Alpha", 1.0, 100, 250, ACTION_SF),
    (4, 70, "u2", "Alpha", 2.0, 100, 250, ACTION_SF),
]

CATALOG_ROWS = [
    ("Alpha", 2010, "2h 5min", "Action; Sci-Fi;", 8.0, 100),
    ("Alpha", 2010, "2h 5min", "Action; Sci-Fi;", 7.9, 90),
    ("Alpha", 1999, "46min", "Action;", 6.5, 10),
    ("Beta: Two", 2010, "3h", "Film Noir;", 7.0, 50),
    ("Gamma", 2005, None, None, None, 0),
]

ENVELOPE = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
)


def _write_batches(folder: str, batches: list[list[dict]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=1):
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def _message(offset, t, user, title, rating, budget, revenue, genres, partition=0):
    payload = {"id": 7, "original_title": title, "budget": budget, "revenue": float(revenue), "genres": genres,
               "user_id": user, "rating": str(rating)}
    return {"key": f"7_{user}".encode(), "value": json.dumps(payload).encode(), "topic": "movies",
            "partition": partition, "offset": offset, "timestamp": dt.datetime.fromtimestamp(t, dt.timezone.utc),
            "timestampType": 0}


@pytest.fixture
def event_dir(scratch):
    folder = os.path.join(scratch, "events")
    batches = [[_message(i, *e[1:]) for i, e in enumerate(EVENTS) if e[0] == b] for b in (1, 2, 3, 4)]
    _write_batches(folder, batches)
    return folder


def _run(spark, scratch, name, stream, mode="append"):
    out = os.path.join(scratch, name)
    run_to_table(stream, out + "/out", out + "/chk", mode)
    return spark.read.parquet(out + "/out")


def _decoded(spark, folder):
    return ingest.decode_rating_events(read_event_stream(spark, folder, max_files_per_trigger=1))


def _secs(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def test_user_windows_drop_late_rows_and_hold_open_windows(spark, scratch, event_dir):
    out = _run(spark, scratch, "s02", queries.user_window_rating(_decoded(spark, event_dir)))
    got = sorted((_secs(r["window_start"]), r["user_id"], r["avg_rating"]) for r in out.collect())
    assert got == [(0, "u1", 4.5), (5, "u1", 5.0), (5, "u2", 3.0)]


def test_title_windows_count_rows_of_open_windows(spark, scratch, event_dir):
    out = _run(spark, scratch, "s03", queries.title_window_rating(_decoded(spark, event_dir)))
    got = sorted((_secs(r["window_start"]), r["original_title"], r["count"], round(r["avg_rating"], 6)) for r in out.collect())
    assert got == [(0, "Alpha", 3, round(10 / 3, 6)), (0, "Beta: Two", 1, 5.0), (0, "Unknown", 1, 3.0)]


def test_genre_windows_read_literal_lists(spark, scratch, event_dir):
    out = _run(spark, scratch, "s04", queries.genre_window_rating(_decoded(spark, event_dir)))
    got = sorted((_secs(r["window_start"]), r["name"], r["avg_rating"]) for r in out.collect())
    assert got == [(0, "Action", 4.5), (0, "Science Fiction", 4.5), (5, "Drama", 5.0)]


def test_rating_deviation_multiplies_remakes(spark, scratch, event_dir):
    catalog = ingest.ingest_catalog(spark.createDataFrame(CATALOG_ROWS, CATALOG))
    out = _run(spark, scratch, "s01", queries.rating_deviation(_decoded(spark, event_dir), catalog)).collect()
    assert len(out) == 10
    assert sum(r["different"] == "YES" for r in out) == 7


def test_top_earning_titles_ranks_all_windows(spark, scratch, event_dir):
    from cinelytics.streaming.jobs import _run_per_batch

    stream = queries.top_earning_titles(_decoded(spark, event_dir))
    out = _run_per_batch(spark, "top_earning_titles_test", stream, "complete", latest_only=True)
    got = [(r["title"], r["earning_percentage"]) for r in out.collect()]
    assert sorted(got, key=lambda x: (x[1] is None, -(x[1] or 0), x[0])) == [
        ("Unknown", 300),
        ("Alpha", 250),
        ("Alpha", 250),
        ("Beta: Two", None),
    ]


def test_archive_resumes_and_replays_without_duplicates(spark, scratch, event_dir):
    src = os.path.join(scratch, "incoming")
    archive, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "archive-chk")
    files = sorted(os.listdir(event_dir))
    os.makedirs(src)
    for name in files[:2]:
        os.link(os.path.join(event_dir, name), os.path.join(src, name))
    archive_rating_events(spark, src, archive, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(archive).count() == 3
    for name in files[2:]:
        os.link(os.path.join(event_dir, name), os.path.join(src, name))
    # Forget that the last batch was committed, as after a crash between the
    # sink write and the commit; the restart replays it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    archive_rating_events(spark, src, archive, checkpoint, max_files_per_trigger=1).awaitTermination()
    stored = spark.read.parquet(archive)
    assert stored.count() == len(EVENTS)
    assert stored.select("partition", "offset").distinct().count() == len(EVENTS)


def test_dedupe_keeps_first_copy_across_batches(spark, scratch):
    folder = os.path.join(scratch, "copies")
    m = _message(5, 10, "u1", "Alpha", 4.0, 1, 1, None)
    copy_later = dict(m, offset=9)
    copy_lower_partition = dict(m, partition=0, offset=3)
    first_of_other = dict(_message(6, 11, "u2", "Beta", 3.0, 1, 1, None), partition=1)
    other_same_batch = dict(first_of_other, partition=0, offset=40)
    _write_batches(folder, [[dict(m, partition=2), copy_lower_partition], [copy_later, first_of_other, other_same_batch]])
    out = _run(spark, scratch, "dedupe", dedupe_rating_events(read_event_stream(spark, folder, max_files_per_trigger=1)))
    got = sorted((r["partition"], r["offset"], r["key"], r["original_title"], r["rating"]) for r in out.collect())
    assert got == [(0, 3, "7_u1", "Alpha", 4.0), (0, 40, "7_u2", "Beta", 3.0)]


def test_sessions_split_at_exactly_the_gap(spark, scratch):
    folder = os.path.join(scratch, "sessions")
    times = [0, 29, 59, 200, 400]
    _write_batches(folder, [[_message(i, t, "u1", "A", 1.0, 1, 1, None) for i, t in enumerate(times)]])
    out = _run(spark, scratch, "sessions", queries.user_rating_sessions(_decoded(spark, folder)))
    got = sorted((_secs(r["session_start"]), _secs(r["session_end"]), r["events"]) for r in out.collect())
    assert got == [(0, 59, 2), (59, 89, 1), (200, 230, 1)]


def test_copies_that_come_too_late_do_not_come_out_again(spark, scratch):
    folder = os.path.join(scratch, "in")
    old = [_message(i, 5, "u1", "Alpha", 4.0, 1, 1, None) for i in range(4)]
    _write_batches(folder, [old[:1], [_message(9, 7200, "u2", "Beta", 4.0, 1, 1, None)], *([m] for m in old[1:])])
    out = _run(spark, scratch, "late-copies", dedupe_rating_events(read_event_stream(spark, folder, max_files_per_trigger=1)))
    assert sorted(r.offset for r in out.collect()) == [0, 9]
