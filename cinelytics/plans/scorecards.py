"""Reports that bring the metadata movies together with every other table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import movie_key, release_year, title_form
from cinelytics.plans.ingest import decode_rating_events, latest_movie_meta
from cinelytics.plans.meta_reports import earning_percentage


def _linked(meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """The latest metadata row of every id, with ``best``, the catalog row that fits it.

    Every movie asks for three (title, year) pairs, so the link is an equi-join
    although the years may differ by one.
    """
    movies = latest_movie_meta(meta).select(
        "id",
        "original_title",
        release_year("release_date").alias("release_year"),
        earning_percentage().alias("earning_percentage"),
        title_form("original_title").alias("form"),
    )
    near = F.sequence(F.col("release_year") - 1, F.col("release_year") + 1)
    asked = movies.select("*", F.explode_outer(near).alias("year"))
    rows = catalog.select(title_form("name").alias("form"), "name", "year", "num_raters", "rating")
    order = [F.abs(F.col("year") - F.col("release_year")).alias("apart"), F.col("num_raters").isNull(), -F.col("num_raters")]
    best = F.struct(*order, "name", "year", "rating")
    return (
        asked.join(rows, ["form", "year"], "left")
        .groupBy("id", "original_title", "release_year", "earning_percentage")
        .agg(F.min(F.when(F.col("name").isNotNull(), best)).alias("best"))
    )


def link_movie_tables(meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog row of every metadata movie, by title and release year.

    Titles are compared without regard to case and spacing, years may differ by
    one. The nearest year wins, then the most raters, then name and year in
    order; name and year are null where nothing fits.
    """
    return _linked(meta, catalog).select("id", "original_title", "release_year", "best.name", "best.year")


def _rating_stats(ratings: DataFrame, key: str, count: str, mean: str) -> DataFrame:
    rated = ratings.where(F.col(key).isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy(F.col(key).alias(f"{count}_key")).agg(F.count(F.lit(1)).alias(count), F.avg("rating").alias(mean))


def movie_scorecard(
    meta: DataFrame, catalog: DataFrame, reviews: DataFrame, rating_log: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per metadata movie: its catalog, reviewer, logged and live ratings and its earnings.

    Each source is reduced to one row per movie before it is joined, so a movie
    with very many ratings costs no more than others. Means keep the scale of
    their source.
    """
    card = _linked(meta, catalog).select(
        "id", "best.name", "best.year", F.col("best.rating").alias("catalog_rating"), "earning_percentage"
    )
    card = card.withColumn("movie", movie_key("name", "year"))
    sources = [
        ("movie", _rating_stats(reviews, "movie", "reviews", "review_rating")),
        ("id", _rating_stats(rating_log, "movie_id", "logged", "logged_rating")),
        ("id", _rating_stats(decode_rating_events(events).select("id", "rating"), "id", "live", "live_rating")),
    ]
    for key, stats in sources:
        card = card.join(stats, card[key] == stats[stats.columns[0]], "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reviews", "logged", "live")}
    return card.select(
        "id",
        "name",
        "year",
        F.col("catalog_rating").cast("double").alias("catalog_rating"),
        counts["reviews"],
        "review_rating",
        counts["logged"],
        "logged_rating",
        counts["live"],
        "live_rating",
        "earning_percentage",
    )
