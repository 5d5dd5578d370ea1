"""Removes passages that documents repeat from earlier ones, line by line.

A passage is a run of consecutive lines. Comparing every run with every other is
out of the question, so the search winnows: in each shortest run of ``min_words``
words, the line with the smallest hash is its fingerprint. Two documents that
share a passage of that length share a whole such run, hence its fingerprint.
Only runs whose fingerprint turns up in two places are compared in full.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import stored
from cinelytics.operators.joins import salted_join

PLACE = ["doc_id", "text_hash"]


def line_runs(text: str, min_words: int) -> list[tuple[int, int, int, bytes]]:
    """(first line, last line, fingerprint, digest) of the shortest runs of ``min_words`` words.

    There is one run from every line on and one up to every line, so that runs
    inside a longer passage cover it from end to end. Blank lines take no part.
    """
    at, size, digests = [], [], []
    for number, line in enumerate(text.split("\n")):
        if n := len(line.split()):
            at.append(number)
            size.append(n)
            digests.append(xxhash.xxh3_128_digest(line.strip().encode("utf-8", "surrogatepass")))
    runs, last, total = set(), -1, 0
    for first in range(len(at)):
        while total < min_words and last + 1 < len(at):
            last += 1
            total += size[last]
        if total < min_words:
            break
        runs.add((first, last))
        total -= size[first]
    first, total = 0, 0
    for last in range(len(at)):
        total += size[last]
        while total - size[first] >= min_words:
            total -= size[first]
            first += 1
        if total >= min_words:
            runs.add((first, last))
    found = []
    for first, last in runs:
        inside = digests[first : last + 1]
        fingerprint = int.from_bytes(min(inside)[:8], "little", signed=True)
        found.append((at[first], at[last], fingerprint, xxhash.xxh3_128_digest(b"".join(inside))))
    return found


def _runs_of_batches(min_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, columns = [], ([], [], [], [])
            for i, text in enumerate(batch.column("text").to_pylist()):
                for run in line_runs(text or "", min_words):
                    row.append(i)
                    for column, value in zip(columns, run):
                        column.append(value)
            place = [batch.column(c).take(pa.array(row, pa.int64())) for c in PLACE]
            types = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*place, *(pa.array(v, t) for v, t in zip(columns, types))],
                names=[*PLACE, "first", "last", "fingerprint", "digest"],
            )

    return runs


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, text_hash, lines)``: the numbers of the lines to delete, from 0.

    A line goes if it lies in a run of at least ``min_words`` words that also
    stands earlier: in a document with a smaller id (a smaller text hash for the
    same id) or further up in the same one. So each passage stays where it
    occurs first. Null ids come before all others; rows equal in id and text
    are one document.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    runs = stored(
        keyed.mapInArrow(
            _runs_of_batches(min_words),
            f"doc_id {kind}, text_hash bigint, first int, last int, fingerprint bigint, digest binary",
        ),
        "line_runs",
    )
    place = F.struct("doc_id", "text_hash", "first")
    shared = (
        runs.groupBy("fingerprint")
        .agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .where("low != high")
        .select("fingerprint")
    )
    candidates = salted_join(runs, shared, ["fingerprint"], "left_semi", ["digest", "doc_id", "first"])
    candidates = stored(candidates.drop("fingerprint"), "line_matches")
    earliest = (
        candidates.groupBy("digest")
        .agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
        .where("earliest != latest")
        .drop("latest")
    )
    later = salted_join(candidates, earliest, ["digest"], "inner", ["doc_id", "first"]).where(place != F.col("earliest"))
    return (
        later.select(*PLACE, F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy(*PLACE)
        .agg(F.collect_set("line").alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`, and with their number, ``lines_removed``.

    All rows stay, also those left with an empty text; a null text stays null.
    An older column named ``lines_removed`` is replaced.
    """
    deleted = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_deleted")
    )
    joined = docs.join(deleted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_deleted"))
    return (
        joined.withColumn("_lines", F.when(F.col("_deleted").isNotNull(), lines))
        .withColumns(
            {
                "text": F.when(
                    F.col("_deleted").isNotNull(), F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
                ).otherwise(F.col("text")),
                "lines_removed": F.coalesce(F.array_size("_deleted"), F.lit(0)),
            }
        )
        .drop("_id", "_hash", "_deleted", "_lines")
    )
