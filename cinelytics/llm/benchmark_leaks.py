"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed slots, all
other words stay. Neighbouring slots of one type are one, so a name or number may have
any number of words. Windows of a few template tokens are joined by hash between
benchmark and documents. Matches that line up, give or take a few words, must also agree on their slots:
where the question has the same value twice, so must the document.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import stored
from cinelytics.operators.joins import salted_join

#: Measures that count as a unit right after a number.
UNITS = frozenset(
    """% cm centimeters centimetres cents days degrees dollars euros feet ft g grams hours hrs in inches kg kilograms
    kilometers kilometres km l lb lbs liters litres m meters metres mg miles min minutes ml mm months mph ounces oz
    percent pounds s seconds sec tons weeks yards years""".split()
)
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve hundred thousand".split())
_NUMBER = re.compile(r"[+-]?\d[\d.,:/]*")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
LITERAL, NUMBER, UNIT, NAME, NOTHING = range(5)
#: Windows pass to the join if their hash falls into one of this many bits that the benchmark sets.
FILTER_BITS = 1 << 20


def _describe(word: str) -> tuple[int, int, bool]:
    """(kind, hash of the bare lower-case word, whether a sentence ends after it)."""
    ends = word[-1] in ".!?:"
    bare = word if word == "%" else _EDGES.sub("", word)
    lower = bare.lower()
    if not bare:
        kind = NOTHING
    elif _NUMBER.fullmatch(bare) or lower in NUMBER_WORDS:
        kind = NUMBER
    elif lower in UNITS:
        kind = UNIT
    elif bare[0].isupper() and bare[1:].islower():
        kind = NAME
    else:
        kind = LITERAL
    return kind, xxhash.xxh64_intdigest(lower.encode("utf-8", "surrogatepass")), ends


class Templates:
    """Turns batches of texts into windows of template tokens."""

    def __init__(self, window: int):
        self.weights = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(window)], np.uint64)
        self.known: dict[str, tuple[int, int, bool]] = {}

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text number, template code, bare word hash, is a slot) of every token."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = split.flatten().dictionary_encode()
        if len(self.known) > 500_000:
            self.known.clear()
        for word in (distinct := coded.dictionary.to_pylist()):
            if word not in self.known:
                self.known[word] = _describe(word) if word else (NOTHING, 0, False)
        facts = [self.known[w] for w in distinct] or [(NOTHING, 0, False)]
        index = coded.indices.to_numpy(zero_copy_only=False)
        kind = np.array([f[0] for f in facts], np.int8)[index]
        word = np.array([f[1] for f in facts], np.uint64)[index]
        ends = np.array([f[2] for f in facts], bool)[index]
        text = np.repeat(np.arange(len(lengths)), lengths)
        first = np.ones(len(text), bool)  # of its text or sentence, where a capital says nothing
        first[1:] = (text[1:] != text[:-1]) | ends[:-1]
        real = kind != NOTHING
        kind, word, text, first = kind[real], word[real], text[real], first[real]
        after_number = np.zeros(len(kind), bool)
        after_number[1:] = (kind[:-1] == NUMBER) & (text[1:] == text[:-1])
        slot = (kind == NUMBER) | ((kind == UNIT) & after_number) | ((kind == NAME) & ~first)
        joins = np.zeros(len(kind), bool)  # the slot before it
        joins[1:] = slot[1:] & slot[:-1] & (kind[1:] == kind[:-1]) & (text[1:] == text[:-1])
        begin = np.flatnonzero(~joins)
        if len(begin) < len(kind):
            place = np.arange(len(kind)) - np.repeat(begin, np.diff(np.append(begin, len(kind))))
            value = np.add.reduceat(word * (place.astype(np.uint64) * self.weights[0] + np.uint64(1)), begin)
            kind, word, text, slot = kind[begin], value, text[begin], slot[begin]
        return text, np.where(slot, kind.astype(np.uint64), word), word, slot

    def windows(self, tokens: tuple, rows: int, length: int, whole: bool, passes: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Windows of ``length`` tokens with at least as many words as slots.

        ``tokens`` are those of ``rows`` texts. With ``whole``, only texts of just
        this length have a window; ``passes`` holds the hash bits to keep.
        """
        text, code, word, slot = tokens
        n = max(0, len(text) - length + 1)
        digest, slots = np.zeros(n, np.uint64), np.zeros(n, np.int8)
        for k, weight in enumerate(self.weights[:length]):
            digest += (code[k : k + n] ^ (code[k : k + n] >> np.uint64(31))) * weight
            slots += slot[k : k + n]
        digest ^= digest >> np.uint64(32)
        good = (text[:n] == text[length - 1 :][:n]) & (2 * slots <= length)
        if whole:
            good &= np.bincount(text, minlength=rows)[text[:n]] == length
        if passes is not None:
            good &= passes[(digest & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
        at = np.flatnonzero(good)
        starts = np.searchsorted(text, np.arange(rows))
        inside = at[:, None] + np.arange(length)
        return {
            "row": text[at],
            "position": at - starts[text[at]],
            "template": digest[at].view(np.int64),
            "words": word[inside].view(np.int64),
            "slots": slot[inside],
        }


def template_windows(texts: DataFrame, keys: list[str], window: int, short: list[int] | None = None, passes=None) -> DataFrame:
    """``keys``, position, length, template hash and slot values of every template window of column ``text``.

    Windows have ``window`` tokens, and also each length in ``short``. Without
    ``short``, texts of fewer than ``window`` tokens are one window each.
    ``passes`` is a broadcast array of hash bits; windows outside it are left out.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(window)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                tokens = templates.tokens(part.column("text"))
                for length in [*(range(1, window) if short is None else short), window]:
                    whole = short is None and length < window
                    found = templates.windows(tokens, part.num_rows, length, whole, passes.value if passes else None)
                    ends = np.concatenate([[0], np.cumsum(found["slots"].sum(axis=1))]).astype(np.int32)
                    values = pa.ListArray.from_arrays(pa.array(ends), pa.array(found["words"][found["slots"]]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(part.column(k).take(pa.array(found["row"])) for k in keys),
                            pa.array(found["position"].astype(np.int32)),
                            pa.array(np.full(len(found["row"]), length, np.int32)),
                            pa.array(found["template"]),
                            values,
                        ],
                        names=[*keys, "position", "length", "template", "slots"],
                    )

    types = ", ".join(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys)
    return texts.select(*keys, "text").mapInArrow(
        of_batches, f"{types}, position int, length int, template bigint, slots array<bigint>"
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5, drift: int = 4) -> DataFrame:
    """``(doc_id, text_hash, item_id, matched, windows, altered)`` of documents that contain benchmark items.

    A document contains an item if at least ``share`` of the item's template
    windows stand in it at one alignment, or at alignments up to ``drift`` tokens
    apart, as after a longer or shorter wording, with consistent slots: each slot value
    of the item always meets the same value in the document, and the other way
    round. ``altered`` says that some value differs from the item's. Items with
    fewer than ``window`` tokens must stand there as a whole. Null texts match
    nothing; equal rows count once.
    """
    spark = docs.sparkSession
    items = stored(template_windows(benchmark, ["item_id"], window).distinct(), "benchmark_templates")
    # At most FILTER_BITS numbers reach the driver, however large the benchmark is.
    bits = items.select(F.col("template").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).distinct().collect()
    passes = np.zeros(FILTER_BITS, bool)
    passes[[r.bit for r in bits]] = True
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    short = sorted(r.length for r in items.where(F.col("length") < window).select("length").distinct().collect())
    found = template_windows(keyed, ["doc_id", "text_hash"], window, short, spark.sparkContext.broadcast(passes))
    sizes = items.groupBy("item_id").agg(F.count_distinct("position").alias("windows"))
    known = items.select("item_id", "template", F.col("position").alias("_at"), F.col("slots").alias("_values"))
    met = salted_join(found, known, ["template"], "inner", ["doc_id", "text_hash", "position"]).withColumn(
        "shift", F.col("position") - F.col("_at")
    )
    # Each match counts at its own shift, and in every range of shifts that holds it.
    ranges = [F.struct((F.col("shift") - k).alias("low"), F.lit(width).alias("width")) for width in {0, drift} for k in range(width + 1)]
    met = met.withColumn("shifts", F.explode(F.array(*ranges)))
    place = ["doc_id", "text_hash", "item_id", "shifts"]
    pairs = F.arrays_zip(F.col("_values").alias("item"), F.col("slots").alias("doc"))
    aligned = met.groupBy(*place).agg(
        F.count_distinct("_at").alias("matched"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    one_to_one = (F.size(F.array_distinct("pairs.item")) == F.size("pairs")) & (
        F.size(F.array_distinct("pairs.doc")) == F.size("pairs")
    )
    return (
        aligned.where(one_to_one)
        .withColumn("altered", F.exists("pairs", lambda p: p["item"] != p["doc"]))
        .join(sizes, "item_id")
        .where(F.col("matched") >= share * F.col("windows"))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(F.struct("matched", "windows", "altered")).alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.*")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_leaks` finds."""
    leaks = benchmark_leaks(docs, benchmark, window, share)
    listed = leaks.select(F.struct("doc_id", "text_hash").alias("_place")).distinct()
    placed = docs.withColumn("_place", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return placed.join(listed, "_place", "left_anti").drop("_place")
