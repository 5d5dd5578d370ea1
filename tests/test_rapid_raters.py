"""Alerts for rapid raters, from messages in one batch, in many, and after a stop."""

import os
import random

from pyspark.sql import functions as F

from cinelytics.sinks.stream import run_to_table
from cinelytics.streaming.jobs import decoded_stream, run_rapid_rater_alerts
from cinelytics.streaming.rapid_raters import rapid_rater_alerts

from tests.test_stream_edges import _message, _write_batches


def plain_alerts(messages):
    """messages: (offset, time, user, title); compares every message with all others."""
    found = {}
    for offset, at, user, title in messages:
        titles = {t for _, a, u, t in messages if u == user and t is not None and at - 10 < a <= at}
        if user is not None and title is not None and len(titles) >= 5:
            found[offset] = (user, len(titles))
    return found


def made_up_messages(n=600):
    rng = random.Random(7)
    rows = [(i, 1000 + i // 3 + rng.choice([0, 0, 0.5]), rng.choice(["ann", "ann", "Ann", "bob", None]), rng.choice([*"abcdefgh", None])) for i in range(n)]
    return rows + [(n + i, *rows[i * 7][1:]) for i in range(40)]  # resent and so late


def stored(rows):
    return [_message(i, at, user, title, 3.0, 1, 1, None) for i, at, user, title in rows]


def test_alerts_equal_plain_comparison(spark, scratch):
    rows = made_up_messages()
    _write_batches(os.path.join(scratch, "in"), [stored(rows)])
    alerts = run_rapid_rater_alerts(spark, os.path.join(scratch, "in")).withColumn("at", F.unix_millis("timestamp") / 1000).collect()
    assert {r.offset: r.at for r in alerts} == {r.offset: rows[r.offset][1] for r in alerts}
    got = {r.offset: (r.user_id, r.titles) for r in alerts}
    assert got == plain_alerts(rows) and len(got) > 50


def test_late_messages_and_a_stop(spark, scratch):
    """The same alerts, each once, when messages come in batches and the query is stopped between them."""
    rows = made_up_messages()
    folder, out, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "checkpoint"))
    parts = [stored(rows[i::3]) for i in range(3)]  # every batch is full of messages older than the last one's
    for n in (2, 3):
        _write_batches(folder, parts[:n])
        run_to_table(rapid_rater_alerts(decoded_stream(spark, folder, 1)), out, checkpoint, "append")
    got = [r.offset for r in spark.read.parquet(out).collect()]
    assert len(got) == len(set(got)) and set(got) == set(plain_alerts(rows))
    run_to_table(rapid_rater_alerts(decoded_stream(spark, folder, 1)), out, checkpoint, "append")
    assert spark.read.parquet(out).count() == len(got)
