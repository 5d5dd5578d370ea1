"""Draws the documents that read most like a target collection.

Runs of consecutive words are counted in hash buckets, over all documents and over
the target. A document weighs as much as its runs are more common in the target.
Random noise on the weights turns "the highest scores" into a sample without
replacement in which the chance of a document follows its weight.

Hashing every run on its own would read each word once per run it belongs to. Here
a text is read once, keeping the CRC of every beginning that ends with a word. The
CRC of any run follows from those of two beginnings: CRCs are linear over GF(2), so
the part before the run can be shifted by the run's length and cancelled.
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.text import stored

#: Bytes of a text as they are compared: letters A-Z in lower case, other ASCII than letters and digits as spaces.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SPACE_CRC = np.uint32(zlib.crc32(b" "))


def _shifted(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """``crcs`` moved by the bytes that ``tables`` (..., 4, 256) stand for."""
    parts = (tables[..., i, crcs >> np.uint32(8 * i) & np.uint32(255)] for i in range(4))
    return np.bitwise_xor.reduce(list(parts))


@lru_cache(1)
def _shift_tables() -> np.ndarray:
    """Tables ``[d, n]`` that move a CRC by ``n * 256**d`` bytes, for n under 256."""
    one = np.arange(1024, dtype=np.uint32).reshape(4, 256) % 256 << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = np.zeros((4, 256, 4, 256), np.uint32)
    step = one
    for _ in range(8):  # a byte is eight divisions by the polynomial
        step = step >> np.uint32(1) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    for digit in tables:
        digit[0] = one
        for n in range(1, 256):
            digit[n] = _shifted(step, digit[n - 1])
        step = _shifted(step, digit[255])
    return tables


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to the CRC of its text continued by ``lengths`` bytes."""
    for tables in _shift_tables():
        digit = lengths & 255
        crcs = np.bitwise_xor.reduce([tables[digit, i, crcs >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])
        lengths = lengths >> 8
        if not lengths.any():
            return crcs
    raise ValueError("runs of 4 GiB and more have no CRC here")


def run_crcs(text: bytes, longest: int = 2) -> tuple[int, list[np.ndarray]]:
    """Number of words of a text, and the CRC-32 of every run of 1, 2, ... ``longest`` words.

    Words of a run are joined by one space.
    """
    words = text.translate(NORMAL).split()
    if not words:
        return 0, []
    crc, ends = 0, []
    crc32 = zlib.crc32
    for piece in [words[0], *(b" " + w for w in words[1:])]:
        crc = crc32(piece, crc)
        ends.append(crc)
    end = np.array(ends, np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.zeros_like(end)  # CRC of all before each word, its space included
    start[1:] = shift(end[:-1], np.ones(len(words) - 1, np.int64)) ^ SPACE_CRC
    runs, length = [], size
    for n in range(min(longest, len(words))):
        if n:
            length = length[:-1] + 1 + size[n:]
        runs.append(end[n:] ^ shift(start[: len(words) - n], length))
    return len(words), runs


def run_buckets(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``(doc_id, n_words, runs)``: the buckets of all runs of every text, as packed 32-bit numbers; none for a null text."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n_words, runs = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    count, crcs = run_crcs(text or b"", longest)
                    n_words.append(count)
                    runs.append(b"".join((c % np.uint32(buckets)).astype(kind).tobytes() for c in crcs))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, pa.binary())],
                    names=["doc_id", "n_words", "runs"],
                )

    kind = _kind(buckets)
    return texts.select("doc_id", "text").mapInArrow(scanned, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, runs binary")


def _kind(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; every task sends one row per bucket it met."""
    kind = _kind(buckets)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column("runs").to_pylist():
                total += np.bincount(np.frombuffer(runs, kind), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    rows = found.select("runs").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier a run is in the target, floored.

    Each bucket counts one run more than it has, so that none is impossible.
    """
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def score_documents(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document.

    ``docs`` has doc_id and text, ``target`` text. Words are runs of letters,
    digits and characters beyond ASCII; A-Z are lower-cased. ``weight`` is the
    floored mean of the gains of a document's runs, 0 without any. ``score`` adds
    Gumbel noise that depends on ``seed`` and doc_id alone, so a task that runs
    again deals the same. Null and empty texts have no runs.
    """
    found = stored(run_buckets(docs, buckets, longest), "run_buckets")
    aimed = run_buckets(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest)
    gain = gains(bucket_counts(found, buckets), bucket_counts(aimed, buckets))
    kind = _kind(buckets)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_features, weights, scores = [], [], []
            for doc_id, runs in zip(batch.column("doc_id").to_pylist(), batch.column("runs").to_pylist()):
                of_runs = gain[np.frombuffer(runs, kind)]
                weight = int(of_runs.sum()) // max(len(of_runs), 1)
                drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
                n_features.append(len(of_runs))
                weights.append(weight)
                scores.append(weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), *(pa.array(c, pa.int64()) for c in (n_features, weights, scores))],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    kept = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(scored, f"doc_id {kept}, n_words long, n_features long, weight long, score long")


def rank_highest(scored: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the highest scores, null for all documents not drawn.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down; ties go to the smaller doc_id. Scores are whole numbers
    that span some 100,000 values however many documents there are, so the
    counts per score are a small table. They say where each score's ranks begin,
    and only documents of equal score are ordered among each other.
    """
    scored = stored(scored, "scores")
    usable = F.col("n_words") >= least_words
    per_score = stored(scored.where(usable).groupBy("score").agg(F.count(F.lit(1)).alias("n")), "score_counts")
    drawn = (per_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    begins = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before")).where(F.col("_before") < drawn)
    placed = scored.join(F.broadcast(begins), "score", "left")
    near = usable & F.col("_before").isNotNull()
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    return (
        placed.where(near)
        .withColumn("rank", rank)
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        .unionByName(placed.where(~near).withColumn("rank", F.lit(None).cast("long")))
        .select(*scored.columns, "rank")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that are drawn towards ``target``. Each document needs a doc_id of its own."""
    drawn = rank_highest(score_documents(docs, target, seed=seed), percent, least_words).where("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
