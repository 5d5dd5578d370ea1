"""Small hand-built catalogs and reviews with awkward rows: repeated keys,
nulls, ties, colons in titles, unparseable scores."""

import pytest

from cinelytics.plans import catalog_reports as cat
from cinelytics.plans import ingest
from cinelytics.plans import review_reports as rev
from cinelytics.schemas import CATALOG, RAW_REVIEWS

RAW_CATALOG = [
    ("Alpha", 2010, "2h 5min", "Action; Sci-Fi;", 8.0, 100),
    ("Alpha", 2010, "2h 5min", "Action; Sci-Fi;", 7.9, 90),
    ("Alpha", 1999, "46min", "Action;", 6.5, 10),
    ("Beta: Two", 2010, "3h", "Film Noir;", 7.0, 50),
    ("Gamma", 2005, None, None, None, 0),
]

RAW_REVIEW_ROWS = [
    ("Alpha 2010.csv", "u1", "10", None, "great"),
    ("Alpha 2010.csv", "u2", "7", None, "ok"),
    ("Alpha 2010.csv", "u3", "6", None, "meh"),
    ("Alpha 2010.csv", "u4", "6", None, "fine"),
    ("Alpha 2010.csv", "u5", "n/a", None, None),
    ("Alpha 1999.csv", "u1", "3", None, "bad"),
    ("Beta# Two 2010.csv", "u1", "9", None, "superb"),
    ("Orphan 2000.csv", "u2", "5", None, "eh"),
]


@pytest.fixture
def catalog(spark):
    return ingest.ingest_catalog(spark.createDataFrame(RAW_CATALOG, CATALOG))


@pytest.fixture
def reviews(spark):
    return ingest.ingest_reviews(spark.createDataFrame(RAW_REVIEW_ROWS, RAW_REVIEWS))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_keeps_most_raters(catalog):
    assert catalog.count() == 4
    assert catalog.where("name = 'Alpha' AND year = 2010").first()["rating"] == 8.0


def test_ingest_tie_breaks_are_deterministic(spark):
    tied = [("T", 2000, "1h", "A;", 5.0, 10), ("T", 2000, "1h", "B;", 5.0, 10), ("T", 2000, None, "C;", 5.0, 10)]
    out = ingest.ingest_catalog(spark.createDataFrame(tied, CATALOG)).collect()
    assert [r["genres"] for r in out] == ["B;"]


def test_movies_in_year(catalog):
    assert rows(cat.movies_in_year(catalog, 2010), "name") == [("Alpha",), ("Beta: Two",)]
    assert cat.movies_in_year(catalog).columns[-1] == "year"


def test_genre_avg_rating_rounds_half_up_and_squeezes_spaces(catalog):
    assert rows(cat.genre_avg_rating(catalog), "genre", "avg_rating") == [
        ("Action", 7.3),
        ("FilmNoir", 7.0),
        ("Sci-Fi", 8.0),
    ]


def test_genre_avg_runtime_truncates(catalog):
    assert rows(cat.genre_avg_runtime(catalog), "genre", "avg_run_length_in_minutes") == [
        ("Action", 85),
        ("FilmNoir", 180),
        ("Sci-Fi", 125),
    ]


def test_runtime_extremes_ignores_null_runtime(catalog, spark):
    r = cat.runtime_extremes(catalog).first()
    assert (r["min_length_movie"], r["min_length"], r["max_length_movie"], r["max_length"]) == (
        "Alpha",
        46,
        "Beta: Two",
        180,
    )
    empty = cat.runtime_extremes(catalog.limit(0)).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_runtime_extremes_ties_go_to_smallest_name(spark):
    df = spark.createDataFrame(
        [("b", 1, "1h", "", 1.0, 1), ("a", 1, "1h", "", 1.0, 1), (None, 1, "1h", "", 1.0, 1), ("c", 1, "2h", "", 1.0, 1)],
        CATALOG,
    )
    r = cat.runtime_extremes(df).first()
    assert r["min_length_movie"] is None and r["max_length_movie"] == "c"


def test_search_movies_filters_combine(catalog):
    out = cat.search_movies(catalog, genre="Action", minutes=125, min_rating=7)
    assert rows(out, "name", "year") == [("Alpha", 2010)]
    assert cat.search_movies(catalog).count() == 4


def test_search_movies_repeated_token_repeats_row(spark):
    df = spark.createDataFrame([("D", 2000, "1h", "Drama; Drama", 5.0, 1)], CATALOG)
    assert cat.search_movies(df, genre="Drama").count() == 2


@pytest.mark.parametrize(
    "text,minutes",
    [("2h 5min", 125), ("2h", 120), ("45min", 45), ("95 min", 0), ("N/A", 0), ("", 0), (None, None), ("1h30min", 90)],
)
def test_runtime_minutes(spark, text, minutes):
    df = spark.createDataFrame([("x", 2000, text, None, None, None)], CATALOG)
    assert cat.catalog_runtime_minutes(df).first()["minutes"] == minutes


def test_genre_tokens_drop_empty_and_keep_repeats(spark):
    df = spark.createDataFrame([("x", 1, None, " Drama;;Film\tNoir ; Drama", None, None), ("y", 1, None, None, None, None)], CATALOG)
    assert [r["genre"] for r in cat.catalog_genre_tokens(df).collect()] == ["Drama", "FilmNoir", "Drama"]


def test_movie_keys(spark):
    df = spark.createDataFrame([("Alpha: Two#3", 2010, None, None, None, None), (None, 2010, None, None, None, None)], CATALOG)
    assert [r["movie_key"] for r in cat.catalog_movie_keys(df).collect()] == ["Alpha- Two-3 2010", None]


def test_movie_reviews_at_least_compares_numbers(reviews):
    assert rows(rev.movie_reviews_at_least(reviews, "Alpha 2010", 7), "username") == [("u1",), ("u2",)]
    assert rev.movie_reviews_at_least(reviews, "Beta: Two 2010", 5).count() == 1


def test_user_reviews(reviews):
    assert rev.user_reviews(reviews, "u1").count() == 3


def test_review_length_stats_counts_null_text_but_does_not_average_it(reviews):
    assert rows(rev.review_length_stats(reviews), "movie", "number_of_reviews", "avg_length_of_reviews") == [
        ("Alpha 1999", 1, 3),
        ("Alpha 2010", 5, 3),
        ("Beta- Two 2010", 1, 6),
        ("Orphan 2000", 1, 2),
    ]


def test_review_vs_catalog_rating_formats_half_even(reviews, catalog):
    out = rows(rev.review_vs_catalog_rating(reviews, catalog), "name", "year", "avg_rating", "num_raters_revs")
    assert out == [("Alpha", 1999, "3.0", 1), ("Alpha", 2010, "7.2", 4), ("Beta- Two", 2010, "9.0", 1)]


def test_genre_review_stats_is_a_mean_of_means(reviews, catalog):
    out = rows(rev.genre_review_stats(reviews, catalog), "genre", "avg_rating", "num_raters")
    assert out == [("Action", 5.1, 5), ("FilmNoir", 9.0, 1), ("Sci-Fi", 7.2, 4)]


@pytest.mark.parametrize(
    "raw,value",
    [("8", 8), (" 08 ", 8), ("10", 10), ("n/a", None), ("10/10", None), ("7.5", None), ("", None), (None, None),
     ("ten", None), ("99999999999", None)],
)
def test_review_rating_parsing(spark, raw, value):
    df = spark.createDataFrame([("A 2000.csv", "u", raw, None, "t")], RAW_REVIEWS)
    assert ingest.ingest_reviews(df).first()["rating"] == value


def test_review_ingest_strips_one_line_break_and_only_a_final_suffix(spark):
    df = spark.createDataFrame(
        [("A.csv B: C# 2001.csv", "user\r\n", "1", "hi\n\n", "keep\n")], RAW_REVIEWS
    )
    r = ingest.ingest_reviews(df).first()
    assert (r["username"], r["title"], r["review"], r["movie"]) == ("user", "hi\n", "keep\n", "A.csv B- C- 2001")
