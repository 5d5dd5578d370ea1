"""Alerts for users who rate many titles within seconds.

Each user has a buffer of messages in time order. A message is judged when it
arrives, and again when a late one changes what stood before it, until the
watermark has passed; it raises one alert at most. A message leaves the buffer when no
message that may still arrive can count it, and a silent user's buffer is dropped by a
timer.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT = "partition int, offset bigint, timestamp timestamp, user_id string, titles bigint"
BUFFER = "at array<bigint>, title array<string>, partition array<int>, offset array<bigint>, alerted array<boolean>"


def titles_within(messages: list[tuple], span: int) -> list[int]:
    """For each of the messages ``(time, title, ...)`` in time order: how many distinct titles
    stand in the ``span`` up to its time, messages of the same time included."""
    inside, counts = Counter(), []
    first = after = 0
    for at, *_ in messages:
        while after < len(messages) and messages[after][0] <= at:
            inside[messages[after][1]] += 1
            after += 1
        while messages[first][0] <= at - span:
            title = messages[first][1]
            inside[title] -= 1
            if not inside[title]:
                del inside[title]
            first += 1
        counts.append(len(inside))
    return counts


def _alerts(least: int, span_ms: int):
    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        passed = state.getCurrentWatermarkMs() * 1000
        messages = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            new = batch[batch["at"] >= passed]  # what comes later than the watermark allows is too late
            messages += zip(new["at"].tolist(), new["original_title"], new["partition"].tolist(), new["offset"].tolist(), [False] * len(new))
        messages.sort(key=lambda m: (m[0], m[2], m[3]))
        counts = titles_within(messages, span_ms * 1000)
        raised = [(m, n) for m, n in zip(messages, counts) if n >= least and not m[4]]
        kept = [(*m[:4], m[4] or n >= least) for m, n in zip(messages, counts) if m[0] > passed - span_ms * 1000]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            state.setTimeoutTimestamp(max(kept[-1][0] // 1000 + span_ms, passed // 1000 + 1))
        elif state.exists:
            state.remove()
        if raised:
            yield pd.DataFrame(
                {
                    "partition": [m[2] for m, _ in raised],
                    "offset": [m[3] for m, _ in raised],
                    "timestamp": pd.to_datetime([m[0] for m, _ in raised], unit="us", utc=True),
                    "user_id": key[0],
                    "titles": [n for _, n in raised],
                }
            )

    return judge


def rapid_rater_alerts(events: DataFrame, least: int = 5, span_ms: int = 10_000, delay: str = "10 minutes") -> DataFrame:
    """One row per message by which its user has rated ``least`` distinct titles within ``span_ms``.

    ``events`` is a stream of decoded rating events. Time is that of sending, so
    messages count in their place if they arrive up to ``delay`` late. ``titles``
    is the count at the moment of the alert. Messages without user or title are
    left out; resent copies are messages of their own but add no title.
    """
    named = events.where("user_id is not null and original_title is not null")
    timed = named.withWatermark("timestamp", delay).select(
        "user_id", "original_title", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("at")
    )
    return timed.groupBy("user_id").applyInPandasWithState(
        _alerts(least, span_ms), ALERT, BUFFER, "append", GroupStateTimeout.EventTimeTimeout
    )
