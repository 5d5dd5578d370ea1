"""Ranked search, compared with scores computed review by review. All reviews are made up for the tests."""

import math
import random
import re

from cinelytics.plans.review_search import index_reviews, search_reviews


def brute_force(rows, words, k):
    texts = [re.findall(r"[^\W\d_]+", (r[2] or "").lower()) for r in rows]
    full = [t for t in texts if t]
    mean = sum(map(len, full)) / len(full)
    scored = []
    for row, text in zip(rows, texts):
        score = 0.0
        for word in sorted(set(words.lower().split())):
            n, f = sum(word in t for t in full), text.count(word)
            if f:
                score += math.log(1 + (len(full) - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
        if score:
            scored.append((-round(score, 6), *row))
    scored.sort(key=lambda s: (s[0], *((v is not None, v or "") for v in s[1:])))
    return [(i, *s[1:], -s[0]) for i, s in enumerate(scored[:k], 1)]


def test_ranking_equals_brute_force(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.choice("AB"), rng.choice(["ann", None]), " ".join(rng.choices(["Déjà", "vu", "plot", "the", "the", "7"], k=rng.randint(0, 9)))) for _ in range(200)]
    rows += [("A", "bob", None), ("A", "bob", ""), ("C", "cat", "the " * 5000 + "vu")] + [("D", None, "plot vu")] * 15
    index_reviews(spark.createDataFrame(rows, "movie string, username string, review string"), f"{scratch}/index")
    for words, k in (("vu", 10), ("The PLOT the", 10), ("déjà vu plot", 30), ("plot unheard", 3)):
        assert [tuple(r) for r in search_reviews(spark, f"{scratch}/index", words, k).collect()] == brute_force(rows, words, k)
    assert search_reviews(spark, f"{scratch}/index", "unheard").count() == 0
    assert search_reviews(spark, f"{scratch}/index", " 7 !").count() == 0


def test_no_reviews(spark, scratch):
    index_reviews(spark.createDataFrame([], "movie string, username string, review string"), f"{scratch}/index")
    assert search_reviews(spark, f"{scratch}/index").count() == 0
