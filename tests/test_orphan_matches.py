"""Misspelt movie keys against a comparison with every catalog row. All titles are made up for the tests."""

import random

from cinelytics.plans.orphan_matches import match_orphan_reviews


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_rows_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    titles = ["".join(rng.choices("abé -", k=rng.randrange(0, 9))) for _ in range(150)] + ["The Long: Road", "The Long# Road", "Ünder"]
    catalog = {(t, y): rng.choice([None, 5, 9]) for t in titles for y in (1999, 2001)} | {("No year", None): 3, (None, 1999): 1}
    movies = {f"{''.join(rng.choices('ABé -', k=rng.randrange(0, 9)))} {rng.choice([1999, 2001, 2010])}" for _ in range(150)}
    movies |= {"THE LONG- ROAD 1999", "The Lng- Roads 2001", "ünder 1999", "x", "", " 1999", "Under 19999"}
    rows = [(m, i % 3 or None) for i, m in enumerate(sorted(movies)) for _ in range(1 + i % 2)]
    frame = spark.createDataFrame([(n, y, r) for (n, y), r in catalog.items()], "name string, year int, num_raters long")
    got = {r.movie: tuple(r)[1:] for r in match_orphan_reviews(spark.createDataFrame(rows, "movie string, rating int"), frame).collect()}

    keys = {(n, y): f"{n} {y}".replace(":", "-").replace("#", "-") for n, y in catalog if n is not None and y is not None}
    expected = {}
    for movie in movies - set(keys.values()):
        near = []
        for (name, year), key in keys.items():
            if key.lower()[-5:] == movie.lower()[-5:] and (d := distance(key.lower(), movie.lower())) <= 2:
                near.append((d, -(catalog[name, year] or 0), name, year))
        best = min(near, default=None)
        expected[movie] = (sum(m == movie for m, _ in rows), *((best[2], best[3], best[0]) if best else (None, None, None)))
    assert got == expected and sum(e[3] is not None for e in expected.values()) > 20
