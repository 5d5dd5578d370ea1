"""Which tokens of two tokenizers stand for the same bytes.

A byte-level BPE (A) and a SentencePiece model (B) encode the same texts. Two tokens
are linked where their bytes overlap, and how many documents link a pair of ids says
how well they translate into each other. Copies of a text have equal tokens, so each
distinct text is encoded and aligned once and counts as often as it occurs.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelytics.llm.bpe import SETTLED, byte_alphabet, rank_encoder
from cinelytics.llm.text import join_counted, stored

#: Aligned words that a worker remembers; with 400 bytes each, about 80 MB.
REMEMBERED = 200_000
#: New words that are encoded as one text.
JOINED = 500
#: Pairs of ids that are looked up in one pass over the texts: 100 MB in each worker.
PAIRS_AT_ONCE = 4_000_000
#: Parquet settings for sorted numbers: their differences take a third of the space.
PACKED = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Aligns texts word by word and remembers the words it has met.

    Both tokenizers end a token before a single space between two visible
    characters, so a text may be cut there and its parts encoded alone.
    """

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.fast_a = rank_encoder(definition)
        self.b = SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        # Ids whose entry has no bytes get one that stands in no text.
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b"\xff"] * (max(vocabulary.values()) + 1)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if set(token) <= set(alphabet):
                self.bytes_a[i] = bytes(alphabet[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([*map(len, entries)]) for entries in (self.bytes_a, self.bytes_b)]
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        #: Every id as written before another of its side, at the end of A's side, of a group and of a word.
        self.written = np.array([f"{i}{end}" for end in ",|;\n" for i in range(self.size)], object)
        joined = any(re.search("[^▁]▁", p) for p in pieces)
        visible = r"[\w!-~]"
        self.words = re.compile("(?!)" if joined else f"(?<={visible}) (?={visible})").split
        self.joins = re.compile("(?!)" if joined else f"{visible}(.*{visible})?", re.S).fullmatch
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def split(self, texts: list[str]) -> tuple[list[list[str]], set[str]]:
        """The parts of each text that may be encoded alone, none for an empty one, and all distinct parts."""
        split = [t.split(" ") if t else [] for t in texts]
        distinct = set().union(*split)
        odd = {w for w in distinct if not self.joins(w)}
        if odd:  # some spaces in their texts are no places to cut
            distinct -= odd
            for i, words in enumerate(split):
                if not odd.isdisjoint(words):
                    split[i] = self.words(texts[i])
                    distinct.update(split[i])
        return split, distinct

    def learn(self, words: set[str]) -> None:
        """Align new words; those whose tokens do not give their bytes back become None.

        Words that may be cut from their neighbours are encoded many at a time, as one
        text: a call for each would take longer than its tokens.
        """
        together, alone = {True: [], False: []}, []
        for word in words.difference(self.known):
            if self.joins(word):
                together[word.isascii() or SETTLED.fullmatch(word) is not None].append(word)
            else:
                alone.append([word])
        failed = self._learn([some[i : i + JOINED] for some in together.values() for i in range(0, len(some), JOINED)])
        for (word,) in self._learn(alone + [[w] for part in failed for w in part]):
            self.known[word] = None

    def _encode_a(self, text: str) -> list[int]:
        if self.fast_a and SETTLED.fullmatch(text):
            return self.fast_a.encode_ordinary(text)
        return self.a.encode(text, add_special_tokens=False).ids

    def _learn(self, parts: list[list[str]]) -> list[list[str]]:
        """Align the words of each part, encoded as one text; returns the parts whose tokens do not give their bytes back."""
        texts = [" ".join(part) for part in parts]
        whole, tokens_a, tokens_b, failed = [], [], [], []
        for part, text, b in zip(parts, texts, self.b.encode(texts, num_threads=1)):
            a = self._encode_a(" " + text)
            if b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode():
                whole += part
                tokens_a.append(a)
                tokens_b.append(b)
            else:
                failed.append(part)
        if whole:
            ends = np.cumsum([len(w.encode()) + 1 for w in whole])
            self.known.update(zip(whole, self._aligned_words(*map(_flat, (tokens_a, tokens_b)), ends)))
        return failed

    def align(self, tokens_a: list[list[int]], tokens_b: list[list[int]]) -> Iterator[tuple[str, bytes, int]]:
        """Groups, links and number of A tokens of each word, from its tokens by A and by B.

        A group ends where tokens of both end; ``1,2|3;4|5`` has two. A link is a pair of
        tokens that share a byte, so there is one up to every byte where a token ends.
        """
        a = _flat(tokens_a)
        return self._aligned_words(a, _flat(tokens_b), np.cumsum(self.lengths[0][a])[np.cumsum([*map(len, tokens_a)]) - 1])

    def _aligned_words(self, a: np.ndarray, b: np.ndarray, word_ends: np.ndarray) -> Iterator[tuple[str, bytes, int]]:
        """What :meth:`align` gives, for words laid end to end whose last bytes are at ``word_ends``."""
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends_a, ends_b = np.zeros((2, word_ends[-1] + 1), bool)  # whether a token ends at a byte, counted from 1
        ends_a[end_a] = ends_b[end_b] = True
        ended_a, ended_b = np.cumsum(ends_a), np.cumsum(ends_b)  # tokens that end up to a byte
        ends, shared = np.flatnonzero(ends_a | ends_b), np.flatnonzero(ends_a & ends_b)
        links = a[ended_a[ends - 1]] * len(self.bytes_b) + b[ended_b[ends - 1]]

        # Each group is written as its A tokens, then its B tokens.
        groups_a, groups_b = (np.diff(ended[shared], prepend=0) for ended in (ended_a, ended_b))
        before_a = np.repeat(ended_b[shared] - groups_b, groups_a)
        before_b = np.repeat(ended_a[shared], groups_b)
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + before_a] = self.written[a + np.where(ends_b[end_a], self.size, 0)]
        after_b = np.where(ends_a[end_b], 2 * self.size, 0)
        after_b[ended_b[word_ends] - 1] = 3 * self.size
        texts[np.arange(len(b)) + before_b] = self.written[b + after_b]

        pairs, pair_at = links.tobytes(), 0
        pair_ends = 8 * np.cumsum(ends_a | ends_b)[word_ends]
        counts = np.diff(ended_a[word_ends], prepend=0)
        for groups, n_a, pair_end in zip("".join(texts.tolist()).split("\n"), counts.tolist(), pair_ends.tolist()):
            yield groups, pairs[pair_at:pair_end], n_a
            pair_at = pair_end

    def aligned(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int]]:
        """Groups, pair numbers of all links and number of A tokens of each text."""
        split, distinct = self.split(texts)
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(distinct)
        for words in split:
            found = [self.known[w] for w in words]
            if found and None not in found:
                groups, pairs, n_a = zip(*found)
                yield ";".join(groups), np.frombuffer(b"".join(pairs), np.int64), sum(n_a)
            else:
                yield "", np.array([], np.int64), 0


def _flat(tokens: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(tokens), np.int64, sum(map(len, tokens)))


@lru_cache(2)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker: the words it knows serve later tasks too."""
    return Aligner(definition, model)


def _lists(values: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, np.array([], kind)]).astype(kind)))


def _pieces(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def aligned_texts(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """``(text_key, copies, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)`` of every distinct text.

    ``pairs`` are the linked pairs of ids, as A id times size of B's vocabulary
    plus B id, in order, and ``times`` how often each is linked. ``byte_bpe`` and
    ``piece_bpe`` are paths of a tokenizer definition and a SentencePiece model.
    A encodes the text after a space, as B puts one before it. Null and empty texts
    have no tokens, nor have texts whose tokens do not join to the same bytes.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_bpe, encoding="utf-8") as a, open(piece_bpe, "rb") as b:
        models = context.broadcast((a.read(), b.read()))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        aligner = _aligner(*models.value)
        for part in (p for batch in batches for p in _pieces(batch)):
            numbers, digests, pairs, times = [], [], [], []
            for groups, links, n_a in aligner.aligned(part.column("text").to_pylist()):
                distinct, count = np.unique(links, return_counts=True)
                n_groups = groups.count("|")
                numbers.append((n_a, len(links) + n_groups - n_a, n_groups, len(links)))
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                pairs.append(distinct)
                times.append(count)
            counts = [pa.array(c, pa.int64()) for c in zip(*numbers)]
            yield pa.RecordBatch.from_arrays(
                [part.column("text_key"), part.column("copies"), *counts, pa.array(digests), _lists(pairs, np.int64), _lists(times, np.int32)],
                names=["text_key", "copies", *MEASURES, "groups_sha256", "pairs", "times"],
            )

    distinct = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    numbers = ", ".join(f"{m} long" for m in MEASURES)
    return distinct.select(text_key("text").alias("text_key"), "copies", "text").mapInArrow(
        align_batches, f"text_key binary, copies long, {numbers}, groups_sha256 string, pairs array<long>, times array<int>"
    )


def text_key(text: str) -> Column:
    """What stands for a text in joins: its SHA-256, 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, docs)``: how many documents link each pair of ids. Tasks add up what they hold first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = np.repeat(batch.column("copies").to_numpy(), batch.column("pairs").value_lengths().to_numpy())
            pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
            docs = np.zeros(len(pairs), np.int64)
            np.add.at(docs, place, copies)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs)], names=["pair", "docs"])

    return aligned.select("copies", "pairs").mapInArrow(counted, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _looked_up(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(text_key, n_best, count_sum)`` over those links whose pair is in ``counts`` (pair, docs, best), a table of bounded size."""
    rows = counts.orderBy("pair").toArrow()
    table = aligned.sparkSession.sparkContext.broadcast([rows.column(c).to_numpy() for c in ("pair", "docs", "best")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = table.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            times = np.where(known[place] == pairs, times, 0) if len(known) else times * 0
            ends = np.cumsum(np.concatenate([[0], batch.column("pairs").value_lengths().to_numpy()]))
            sums = []
            for links in (times * best[place], times * docs[place]) if len(known) else (times, times):
                total = np.concatenate([[0], np.cumsum(links, dtype=np.int64)])
                sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), *sums], names=["text_key", "n_best", "count_sum"])

    return aligned.select("text_key", "pairs", "times").mapInArrow(summed, "text_key binary, n_best long, count_sum long")


def tokenizer_links(docs: DataFrame, byte_bpe: str, piece_bpe: str, pairs_at_once: int = PAIRS_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers align on every document, and what their ids have in common.

    The first table has one row per row of ``docs`` (doc_id, text): doc_id, the
    columns of :func:`aligned_texts` up to ``groups_sha256``, ``n_best`` (links
    whose pair is linked in as many documents as any pair of that A id) and
    ``count_sum`` (over all links, the number of documents that link the pair).
    The second, ``(a_id, b_id, docs, best)``, is the translation table. It is
    looked up in passes of ``pairs_at_once`` pairs, each sent to every worker, so
    memory stays bounded for any number of pairs.
    """
    spark: SparkSession = docs.sparkSession
    size_b = SentencePieceProcessor(model_file=piece_bpe).vocab_size()
    aligned = stored(aligned_texts(docs, byte_bpe, piece_bpe), "aligned_texts", **PACKED)
    of_a = Window.partitionBy(F.expr(f"pair div {size_b}"))  # at most one row per B id
    counts = stored(pair_counts(aligned).withColumn("best", F.col("docs") == F.max("docs").over(of_a)), "token_pairs")
    passes = max(1, -(-counts.count() // pairs_at_once))
    sums = None
    for i in range(passes):
        part = _looked_up(aligned, counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == i))
        sums = part if sums is None else sums.union(part)
    sums = sums.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measured = stored(aligned.drop("pairs", "times").join(sums, "text_key"), "text_links")
    keyed = docs.select("doc_id", text_key("text").alias("text_key"))
    per_document = join_counted(keyed, measured, ["text_key"], "copies", ["doc_id"])
    names = ["doc_id", *MEASURES, "groups_sha256", "n_best", "count_sum"]
    pairs = counts.select(F.expr(f"pair div {size_b}").alias("a_id"), F.expr(f"pair % {size_b}").alias("b_id"), "docs", "best")
    return per_document.select(names), pairs
