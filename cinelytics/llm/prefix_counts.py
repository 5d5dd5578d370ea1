"""Token counts of every beginning of a text.

How much of a document fits into a budget, or how many tokens its first thousand
characters have, are questions about beginnings. A table with the exact count of
each answers them all, and the text is never encoded again.

The last token of a beginning is the one vocabulary entry that fits to the
encoding of what comes before it: its pair with the token before must encode to
just these two. So the counts follow by dynamic programming, each from an
earlier one plus one.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.bpe import byte_alphabet

#: The pieces that byte-level vocabularies of this kind encode separately.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPACES = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
#: Endings that are one piece only once they are complete.
_LATE_PIECES = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts the tokens of all beginnings of texts for one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        alphabet = byte_alphabet()

        def data(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        #: Finds every vocabulary entry in a piece, its bytes written as Latin-1 characters.
        self.entries = ahocorasick.Automaton()
        for token in loaded["model"]["vocab"]:
            entry = data(token)
            self.entries.add_word(entry.decode("latin-1"), entry)
        self.entries.make_automaton()
        merges = [m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"]]
        self.ranks = {(data(a), data(b)): rank for rank, (a, b) in enumerate(merges)}
        self.special = [t["content"] for t in loaded["added_tokens"]]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        #: For every merged token when it is made, and from which two.
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _fitting(self, before: bytes, token: bytes) -> bool:
        """Whether ``before`` and ``token`` next to each other encode to just these two.

        They do unless, at some moment on the way, the parts that touch would
        have merged. The moments are looked at backwards: the token that was made
        last is taken apart, until single bytes touch.
        """
        ranks, made, latest = self.ranks, self.made, len(self.ranks)
        left, right = before, token
        while True:
            if ranks.get((left, right), latest) < latest:
                return False
            made_left, made_right = made.get(left), made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                latest, left = made_left[0], made_left[2]
            else:
                latest, right = made_right[0] + 1, made_right[1]

    def _counts(self, piece: str) -> np.ndarray:
        """Token counts after each character of one piece."""
        data = piece.encode("utf-8", "surrogatepass")
        counts, last, fits = [0] * (len(data) + 1), [b""] * (len(data) + 1), self.fits
        for at, token in self.entries.iter(data.decode("latin-1")):
            end = at + 1
            if last[end]:
                continue
            start = end - len(token)
            if start:
                pair = last[start], token
                fitting = fits.get(pair)
                if fitting is None:
                    fitting = fits[pair] = self._fitting(*pair)
                if not fitting:
                    continue
            counts[end] = counts[start] + 1
            last[end] = token
        found = np.array(counts[1:], np.int32)
        if len(data) > len(piece):
            found = found[np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in piece]) - 1]
        if piece in _LATE_PIECES:
            found[1] = 2
        return found

    def of_pieces(self, pieces: list[str]) -> np.ndarray:
        """Token counts after each character of the pieces, each piece counted from 0."""
        for piece in set(pieces).difference(self.pieces):
            self.pieces[piece] = self._counts(piece).tobytes()
        found = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)
        if len(self.pieces) > 1_000_000:
            self.pieces.clear()
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        return found

    def _plain(self, text: str) -> np.ndarray:
        """Counts after each character of a text without special strings."""
        pieces = PIECES.findall(text)
        if not pieces:
            return np.zeros(0, np.int32)
        counts = self.of_pieces(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        totals = counts[np.cumsum(lengths) - 1]
        counts = counts + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, lengths)
        for spaces in _SPACES.finditer(text):  # a run of white space is one piece while nothing follows it
            start, end = spaces.span()
            counts[end - 1] = (counts[start - 1] if start else 0) + self.of_pieces([spaces[0]])[-1]
        return counts

    def table(self, text: str) -> np.ndarray:
        """Token counts of the first 0, 1, 2, ... characters, up to the whole text."""
        tables, total, start = [np.zeros(1, np.int32)], 0, 0
        for special in self.at_special.finditer(text):
            before = text[start : special.start()]
            counts = self._plain(before)
            # While the special string is incomplete, its characters are ordinary text.
            open_ended = self._tail(before, special[0][:-1])
            tables += [counts + total, open_ended + total]
            total += 1 + (int(counts[-1]) if len(counts) else 0)
            tables.append(np.array([total], np.int32))
            start = special.end()
        tables.append(self._plain(text[start:]) + total)
        return np.concatenate(tables).astype(np.int32)

    def _tail(self, before: str, more: str) -> np.ndarray:
        """Counts of ``before`` plus 1, 2, ... characters of ``more``; only the last pieces are looked at."""
        pieces = PIECES.findall(before[-1000:])
        if len(before) > 1000 and len(pieces) < 4:
            return self._plain(before + more)[len(before) :]
        joined = "".join(pieces[-2:])
        whole = self._plain(before)
        at = len(before) - len(joined)
        base = int(whole[at - 1]) if at else 0
        return self._plain(joined + more)[len(joined) :] + base


@lru_cache(2)
def _counter(definition: str) -> PrefixCounter:
    """One counter per Python worker: the pieces it knows serve later tasks too."""
    return PrefixCounter(definition)


def with_prefix_counts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``prefix_tokens`` in place of the text: entry k counts the tokens of its first k characters.

    ``path`` is a byte-level BPE definition. Counts are those of encoding each
    beginning without begin and end tokens; special strings in the text are one
    token. A null text counts as empty. An older column of that name is replaced.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c not in (text, "prefix_tokens")]
    schema = T.StructType(
        [*(docs.schema[c] for c in others), T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))]
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                tables = [counter.table(value or "") for value in part.column(text).to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(t) for t in tables])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tables)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), lists], [*others, "prefix_tokens"])

    return docs.select(*others, text).mapInArrow(counted, schema)


def tokens_in_all(prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("bigint")


def longest_prefix(limit: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Characters of the longest beginning with at most ``limit`` tokens."""
    return F.size(prefix_tokens) - 1 - F.coalesce(
        F.array_position(F.reverse(F.transform(prefix_tokens, lambda n: n <= limit)), True) - 1, F.lit(0)
    )
