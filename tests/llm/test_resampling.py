import hashlib
import math
import random
import re
import zlib

import numpy as np

from cinelytics.llm.resampling import rank_highest, resample, run_crcs, score_documents, shift

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_sample(docs, target, percent=25):
    """All values by their definition, with every run hashed on its own."""
    found = {d: [zlib.crc32(r.encode()) % 10_000 for r in plain_runs(t)[1]] for d, t in docs}
    s, t = [0] * 10_000, [0] * 10_000
    for runs in found.values():
        for b in runs:
            s[b] += 1
    for text in target:
        for r in plain_runs(text)[1]:
            t[zlib.crc32(r.encode()) % 10_000] += 1
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + 10_000) / ((x + 1) * (sum(t) + 10_000)))) for x, y in zip(s, t)]
    rows = {}
    for d, runs in found.items():
        weight = math.floor(sum(gain[b] for b in runs) / len(runs)) if runs else 0
        h = int(hashlib.sha256(f"7:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    usable = [d for d, text in docs if len(plain_runs(text)[0]) >= 20]
    best = sorted(usable, key=lambda d: (-rows[d][2], d))[: percent * len(usable) // 100]
    for i, d in enumerate(best):
        rows[d][3] = i + 1
    return rows


def test_crc_of_a_run_follows_from_two_beginnings():
    texts = ["", " ,.", "One", "one two", "É été x y_z 9a", "w" * 70_000 + " b " + "c" * 300, "a b c d e f g"]
    for text in texts:
        words = plain_runs(text)[0]
        n_words, runs = run_crcs(text.encode(), 3)
        assert n_words == len(words)
        for n, crcs in enumerate(runs, 1):
            assert crcs.tolist() == [zlib.crc32(" ".join(words[i : i + n]).encode()) for i in range(len(words) - n + 1)]


def test_shift_by_many_lengths():
    lengths = [0, 1, 255, 256, 257, 65_535, 65_536, 70_001]
    got = shift(np.full(len(lengths), zlib.crc32(b"abc"), np.uint32), np.array(lengths))
    assert got.tolist() == [zlib.crc32(b"abc" + bytes(n)) ^ zlib.crc32(bytes(n)) for n in lengths]


def test_sample_equals_plain_one(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("red Blue GREEN tea. sea; été 12 x".split(), k=rng.randrange(0, 60))) for _ in range(300)]
    docs = list(enumerate(texts + [None, "", "tea " * 5000] + [texts[5]] * 150))
    target = ["red tea red tea 12", None, "", "sea sea"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as rank", "2 as runs")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rank_highest(score_documents(frame, aim)).collect()}
    expected = plain_sample(docs, target)
    assert got == expected
    kept = resample(frame, aim)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in expected.items() if r[3]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rank_highest(score_documents(none, none)).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in rank_highest(score_documents(one, none), percent=100).collect()] == [1]
