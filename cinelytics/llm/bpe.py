"""Byte-pair encoding of long texts in independent fragments.

Encoding a text as one piece costs more than encoding its parts, and repeats the
same work for every word seen before. Two bytes that stand next to each other in
no token of the vocabulary can never be merged, so a text may be cut between
them. Fragments between such cuts are encoded on their own, each distinct one
once per worker, and their ids put together again. Texts are cut at white space,
and words once more between letters that stand side by side in no token.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Fragments are remembered while they take up to about this much memory, then forgotten.
REMEMBERED_BYTES = 100_000_000
#: What one takes beside its characters: two entries in tables and the headers of key, ids and decoded text.
BYTES_EACH = 350

#: What byte-level vocabularies encode separately.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of Latin letters and signs, whose classes are the same in all Unicode versions in use.
SETTLED = re.compile(r"[\0-\u024f]*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def rank_encoder(definition: str) -> tiktoken.Encoding | None:
    """A byte-level BPE definition for tiktoken, which encodes new words several times faster.

    None where tiktoken could give other ids: it knows no normalizer and no other
    settings, and merges in the order of the ids. Its tables of letters may be of another
    Unicode version, so give it only characters that :data:`SETTLED` matches.
    """
    loaded = json.loads(definition)
    model, before, alphabet = loaded["model"], loaded["pre_tokenizer"] or {}, byte_alphabet()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    ids = [model["vocab"][token] for token in merged]
    settings = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (
        loaded["normalizer"]
        or (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) != ("ByteLevel", False, True)
        or any(model.get(s) for s in settings)
        or not all(t["special"] for t in loaded["added_tokens"])
        or not set(alphabet) <= set(model["vocab"])
        or any(a >= b for a, b in zip(ids, ids[1:]))
    ):
        return None
    ranks = {bytes(alphabet[c] for c in token): model["vocab"][token] for token in [*alphabet, *merged]}
    return tiktoken.Encoding("byte_bpe", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


def certain_cuts(tokenizer: Tokenizer, word_end: str = "</w>") -> str:
    """The characters around which every text may be cut.

    These are the ASCII characters whose byte has no neighbour in any token, so
    that both pairs around it are certain cuts, and that yield no token
    themselves. For cuts between letters see :func:`letter_cuts`.
    """
    alphabet = byte_alphabet()
    joined: set[int] = set()
    for token in tokenizer.get_vocab(with_added_tokens=True):
        data = [alphabet.get(c, -1) for c in token.removesuffix(word_end)]
        if len(data) > 1:
            joined.update(data)
    return "".join(
        chr(b) for b in range(128) if b not in joined and not tokenizer.encode(chr(b), add_special_tokens=False).ids
    )


def letter_cuts(tokenizer: Tokenizer) -> list[str]:
    """The pairs of small ASCII letters that stand side by side in no token: no merge reaches across them."""
    joined = {token[i : i + 2] for token in tokenizer.get_vocab(with_added_tokens=True) for i in range(len(token) - 1)}
    return [a + b for a in ascii_lowercase for b in ascii_lowercase if a + b not in joined]


class FragmentEncoder:
    """Encodes texts by fragments and remembers the fragments it has met."""

    def __init__(self, definition: str, decode: bool = True):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fragments = re.compile(f"[^{re.escape(certain_cuts(self.tokenizer))}]+").findall
        # The first part of a cut word has no word end, so it is encoded by a tokenizer that adds none.
        inner = json.loads(definition)
        inner["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(inner))
        self.pairs = letter_cuts(self.tokenizer)
        self.cut = re.compile("|".join(f"(?<={a})(?={b})" for a, b in self.pairs) or r"(?!)", re.A | re.I).split
        self.decode = decode
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.starts: dict[str, list[int]] = {}
        self.decoded: dict[str, str] = {}
        self.held = 0

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        """Token ids of fragments; each distinct part of a cut word is encoded once."""
        small = " ".join(words).lower()
        found_pairs = [pair for pair in self.pairs if pair in small]
        listed = small.split(" ") if found_pairs else []
        at = {i for pair in found_pairs for i, word in enumerate(listed) if pair in word}
        cut = {i: self.cut(words[i]) for i in at if words[i].isascii() and words[i].isalpha()}
        if not cut:
            return [f.ids for f in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = [cut[i][-1] if i in cut else word for i, word in enumerate(words)]
        found = [f.ids for f in self.tokenizer.encode_batch_fast(ends, add_special_tokens=False)]
        new = list({part for parts in cut.values() for part in parts[:-1]}.difference(self.starts))
        self.starts.update(zip(new, (f.ids for f in self.inner.encode_batch_fast(new, add_special_tokens=False))))
        self.held += sum(BYTES_EACH + 40 * len(part) for part in new)
        for i, parts in cut.items():
            found[i] = [token for part in parts[:-1] for token in self.starts[part]] + found[i]
        return found

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Token ids of a text, and the text that they decode to (empty without ``decode``)."""
        parts = self.fragments(text)
        new = list(set(parts).difference(self.ids))
        if new:
            found = self._encode_new(new)
            if self.decode:
                self.decoded.update(zip(new, self.tokenizer.decode_batch(found, skip_special_tokens=False)))
            self.ids.update(zip(new, (array("i", ids).tobytes() for ids in found)))
            self.held += BYTES_EACH * len(new) + 8 * sum(map(len, new))
        ids = np.frombuffer(b"".join(map(self.ids.__getitem__, parts)), np.int32)
        decoded = " ".join(filter(None, map(self.decoded.__getitem__, parts))) if self.decode else ""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        return ids, decoded


@lru_cache(1)
def _encoder(definition: str, decode: bool) -> FragmentEncoder:
    """One encoder per Python worker: the fragments it knows serve later tasks too."""
    return FragmentEncoder(definition, decode)


def encode_documents(docs: DataFrame, path: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` in place of the text.

    The result is that of the whole text encoded at once, without begin and end
    tokens, and decoded again with special tokens kept. ``path`` is a word-level
    BPE definition that drops white space. A null text counts as empty and has
    no ids. Rows are independent; columns of the two names are replaced. Without
    ``decode`` there is no ``decoded``, and a column of that name stays.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    new = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())][: 1 + decode]
    others = [c for c in docs.columns if c not in (text, *(f.name for f in new))]
    schema = T.StructType([*(docs.schema[c] for c in others), *new])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        encoder = _encoder(definition.value, decode)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, ends, decoded = [], [0], []
                for value in part.column(text).to_pylist():
                    found, again = encoder.encode(value or "")
                    ids.append(found)
                    ends.append(ends[-1] + len(found))
                    decoded.append(again)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                columns = [*(part.column(c) for c in others), lists, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns[: len(schema)], names=schema.names)

    return docs.select(*others, text).mapInArrow(encoded, schema)
