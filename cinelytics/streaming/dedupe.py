"""Dropping resent copies of rating messages from a stream.

Two messages are copies when key, value and timestamp are all equal. Each set
of copies is identified by a 128-bit digest of those three fields and the
stream is cut into a fixed number of buckets by that digest. A bucket's state
holds the digests it has emitted, with their event times; a digest is evicted
once the watermark passes its time plus the allowed delay, after which no copy
can arrive. Each call of the state function handles all of a bucket's rows of
one micro-batch at once, vectorized in pandas.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelytics.functions.payload import parse_payload, typed_payload_field

_OUT_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
_STATE_SCHEMA = "h1 array<bigint>, h2 array<bigint>, ts array<bigint>"


def copy_digest() -> list[Column]:
    """Columns h1 and h2, which are equal for messages with equal key, value and timestamp."""
    copied = ["key", "value", "timestamp"]
    fields = [F.col(c) for c in copied] + [F.col(c).isNull() for c in copied]  # hashes skip nulls
    return [F.xxhash64(*fields).alias("h1"), F.xxhash64(F.lit("copy-digest"), *fields).alias("h2")]


def _first_copies(delay_ms: int):
    def emit(_bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        watermark = state.getCurrentWatermarkMs()
        rows = rows[rows["ms"].isna() | (rows["ms"] >= watermark)]  # the digests of older copies may be gone
        if state.exists:
            h1, h2, ts = state.get
            seen = pd.DataFrame({"h1": np.asarray(h1, dtype="int64"), "h2": np.asarray(h2, dtype="int64"),
                                 "ts": np.asarray(ts, dtype="int64")})
        else:
            seen = pd.DataFrame({"h1": pd.Series(dtype="int64"), "h2": pd.Series(dtype="int64"),
                                 "ts": pd.Series(dtype="int64")})
        firsts = rows.sort_values(["h1", "h2", "partition", "offset"], kind="mergesort").drop_duplicates(
            ["h1", "h2"], keep="first"
        )
        known = firsts.merge(seen[["h1", "h2"]], on=["h1", "h2"], how="left", indicator=True)["_merge"] == "both"
        fresh = firsts[~known.to_numpy()]
        seen = pd.concat(
            [seen, pd.DataFrame({"h1": fresh["h1"].to_numpy(), "h2": fresh["h2"].to_numpy(), "ts": fresh["ms"].to_numpy()})],
            ignore_index=True,
        )
        seen = seen[seen["ts"] + delay_ms >= watermark]
        state.update((seen["h1"].tolist(), seen["h2"].tolist(), seen["ts"].tolist()))
        if len(fresh):
            yield fresh[["partition", "offset", "timestamp", "key", "value"]]

    return emit


def first_arrivals(
    envelope: DataFrame, delay: str = "10 minutes", delay_ms: int = 600_000, buckets: int = 128
) -> DataFrame:
    """One message per set of copies: the copy with the smallest partition,
    then offset, among those in the micro-batch where the set first appears.

    ``delay`` is the watermark delay of the stream. Messages older than the
    watermark are dropped, so no set comes out twice. A set's digest is kept
    until the watermark passes its event time plus ``delay_ms``. ``buckets``
    bounds the number of state rows; raise it with the message rate.
    """
    cols = envelope.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.unix_millis("timestamp").alias("ms"),
        *copy_digest(),
    ).withColumn("bucket", F.pmod(F.col("h1"), F.lit(buckets)))
    if envelope.isStreaming:
        cols = cols.withWatermark("timestamp", delay)
    return cols.groupBy("bucket").applyInPandasWithState(
        _first_copies(delay_ms), _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def dedupe_rating_events(
    envelope: DataFrame, delay: str = "10 minutes", delay_ms: int = 600_000, buckets: int = 128
) -> DataFrame:
    """First arrivals of each message, with key as text and the title, user and
    rating decoded as in the event decoder."""
    firsts = first_arrivals(envelope, delay, delay_ms, buckets)
    parsed = firsts.select("partition", "offset", "timestamp", "key", parse_payload("value").alias("_p"))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        typed_payload_field(F.col("_p"), "original_title"),
        typed_payload_field(F.col("_p"), "user_id"),
        typed_payload_field(F.col("_p"), "rating"),
    )
