"""Windows and present ratings that late messages revise, over several batches and a stop. All messages are made up for the tests."""

import os
import random

from cinelytics.sources.events import read_event_stream
from cinelytics.streaming.current_ratings import follow_ratings, read_current_ratings, start_current_ratings
from cinelytics.streaming.jobs import decoded_stream, run_title_window_corrections
from cinelytics.streaming.window_corrections import follow_title_windows, last_title_windows, window_versions

from tests.test_stream_edges import _message, _write_batches


def arrivals(n=240):
    """Messages in order of arrival: some are late, some are resent copies in a later batch."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        at = 1000 + i + rng.choice([0, 0, 0, -90])
        rows.append(_message(i, at, str(rng.randint(1, 5)), rng.choice(["Alpha", "Beta", None]), rng.choice([1.0, 4.5]), 1, 1, None))
    return rows + [{**rows[i], "offset": n + i} for i in range(0, n, 9)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_windows_are_the_same_in_one_batch_or_many(spark, scratch):
    messages = arrivals()
    whole, folder, out = (os.path.join(scratch, d) for d in ("whole", "parts", "out"))
    _write_batches(whole, [messages])
    expected = rows(run_title_window_corrections(spark, whole))
    assert sum(r[3] for r in expected) == 240 and sum(r[5] for r in expected) > 30

    parts = [messages[i : i + 70] for i in range(0, len(messages), 70)]
    for n in (2, len(parts)):  # stopped after two batches, then resumed
        _write_batches(folder, parts[:n])
        stream = read_event_stream(spark, folder, 1)
        follow_title_windows(stream, out, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    assert rows(last_title_windows(spark, out)) == expected

    versions = window_versions(spark, out).collect()
    youngest = max(m["timestamp"] for m in messages).timestamp()
    of_window = {}
    for v in versions:
        of_window.setdefault((v.window_start, v.original_title), []).append((v.batch_id, v["count"]))
    closed = {(r[0], r[2]): r[3] for r in expected if r[1].timestamp() <= youngest - 1}
    assert {k: max(v)[1] for k, v in of_window.items()} == closed
    assert any(len(v) > 1 for v in of_window.values())


def test_present_ratings_ignore_order_and_repeats(spark, scratch):
    messages = arrivals()
    log = spark.createDataFrame(
        [(1, 7, 2.0, 5), (1, 7, 3.0, 5), (9, 7, 1.0, 5), (9, 8, float("nan"), 6), (9, None, 1.0, 6)],
        "user_id bigint, movie_id bigint, rating double, seconds bigint",
    ).selectExpr("user_id", "movie_id", "rating", "timestamp_seconds(seconds) as rated_time")
    results = []
    for name, order in (("forward", messages), ("backward", messages[::-1])):
        folder, store = f"{scratch}/{name}", f"{scratch}/{name}-ratings"
        start_current_ratings(log, store)
        parts = [order[i : i + 100] for i in range(0, len(order), 100)]
        for n in (1, len(parts)):
            _write_batches(folder, parts[:n])
            follow_ratings(decoded_stream(spark, folder, 1), store, f"{scratch}/{name}-checkpoint", available_now=True).awaitTermination()
        results.append(rows(read_current_ratings(spark, store)))
    assert results[0] == results[1]
    best = {}
    for m in messages:
        user = int(m["key"].decode().split("_")[1])
        rating = float(m["value"].decode().split('"rating": "')[1].split('"')[0])
        best[user] = max(best.get(user, (m["timestamp"], 0.0)), (m["timestamp"], rating))
    assert {r[0]: r[2] for r in results[0]} == {u: r for u, (_, r) in best.items()} | {9: 1.0}
