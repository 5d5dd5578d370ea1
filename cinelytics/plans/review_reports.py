"""Reports over the ingested reviews, alone or matched to the catalog.

Reviews are matched to catalog rows by text key: the catalog name with ``:``
and ``#`` mapped to ``-``, a space, and the year. Review-side aggregates are
taken per movie before the join, so the join sees one row per reviewed movie
and a hot movie never skews it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import exact_mean, format_tenth_half_even, round_tenth_half_up
from cinelytics.functions.text import genre_tokens, letter_words, movie_from_file_name, movie_key, normalize_movie, strip_white_space
from cinelytics.operators.genres import explode_genres
from cinelytics.operators.joins import salted_join

REVIEW_COLUMNS = ["username", "rating", "title", "review", "movie"]


def movie_reviews_at_least(
    reviews: DataFrame, movie: str = "Lanterns Over Calder Bay 2019", min_rating: int = 5
) -> DataFrame:
    """One movie's reviews rated at least ``min_rating``, compared as numbers.

    The movie argument is normalized like stored keys; on a movie-partitioned
    table the equality prunes every other directory.
    """
    key = movie.replace(":", "-").replace("#", "-")
    return reviews.where(
        (F.col("movie") == F.lit(key)) & (F.col("rating") >= F.lit(int(min_rating)))
    ).select(*REVIEW_COLUMNS)


def user_reviews(reviews: DataFrame, username: str = "marlow_reels") -> DataFrame:
    """All reviews whose username equals ``username`` exactly."""
    return reviews.where(F.col("username") == F.lit(username)).select(*REVIEW_COLUMNS)


def review_length_stats(reviews: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Per movie: all rows counted, and the truncated mean length in code points
    of non-null texts; the first ``limit`` movies by key (``None``: all)."""
    stats = reviews.groupBy("movie").agg(
        F.count(F.lit(1)).alias("number_of_reviews"),
        F.avg(F.length("review")).cast("int").alias("avg_length_of_reviews"),
    )
    stats = stats.orderBy("movie")
    return stats.limit(limit) if limit is not None else stats


def review_movie_stats(reviews: DataFrame) -> DataFrame:
    """Per review movie: row count, count of non-null ratings and their mean
    as a double (an exact integer sum divided once, so correctly rounded)."""
    return reviews.groupBy("movie").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("num_raters_revs"),
        F.avg("rating").alias("_mean"),
    )


def _keyed_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("movie", movie_key("name", "year"))


def review_vs_catalog_rating(reviews: DataFrame, catalog: DataFrame, limit: int | None = 100) -> DataFrame:
    """Reviewers' mean score (text, one decimal, half to even) and count beside
    the catalog's rating and rater count; first ``limit`` rows by name, year."""
    return stats_vs_catalog_rating(review_movie_stats(reviews), catalog, limit)


def stats_vs_catalog_rating(stats: DataFrame, catalog: DataFrame, limit: int | None = 100) -> DataFrame:
    """:func:`review_vs_catalog_rating` from the rows of :func:`review_movie_stats`."""
    stats = stats.select(
        "movie", format_tenth_half_even(F.col("_mean")).alias("avg_rating"), "num_raters_revs"
    )
    joined = _keyed_catalog(catalog).join(stats, "movie", "inner")
    out = joined.select(
        normalize_movie("name").alias("name"),
        "year",
        "avg_rating",
        "rating",
        "num_raters",
        "num_raters_revs",
        F.col("name").alias("_raw_name"),
    ).orderBy("name", "year", "_raw_name")
    if limit is not None:
        out = out.limit(limit)
    return out.drop("_raw_name")


def genre_review_stats(reviews: DataFrame, catalog: DataFrame, limit: int | None = 100) -> DataFrame:
    """Per genre: the rounded mean of per-movie review means (as written in
    :func:`review_vs_catalog_rating`) and the total count of rated reviews;
    the first ``limit`` genres."""
    return stats_per_genre(review_movie_stats(reviews), catalog, limit)


def stats_per_genre(stats: DataFrame, catalog: DataFrame, limit: int | None = 100) -> DataFrame:
    """:func:`genre_review_stats` from the rows of :func:`review_movie_stats`."""
    stats = stats.select(
        "movie", format_tenth_half_even(F.col("_mean")).alias("_text"), "num_raters_revs"
    )
    matched = _keyed_catalog(catalog).select("movie", "genres").join(stats, "movie", "inner")
    out = (
        explode_genres(matched)
        .groupBy("genre")
        .agg(
            round_tenth_half_up(exact_mean(F.col("_text").try_cast("decimal(24,6)"))).alias("avg_rating"),
            F.sum("num_raters_revs").alias("num_raters"),
        )
        .orderBy("genre")
    )
    return out.limit(limit) if limit is not None else out


def review_movie_names(raw_reviews: DataFrame) -> DataFrame:
    """Each distinct review file name, its movie key and its row count."""
    return raw_reviews.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "file_name", movie_from_file_name("file_name").alias("movie"), "rows"
    )


def orphan_review_movies(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review movie keys matching no catalog key, with review counts."""
    stats = reviews.groupBy("movie").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated")
    )
    keys = _keyed_catalog(catalog).select("movie").where(F.col("movie").isNotNull())
    return stats.join(keys, "movie", "left_anti")


def unreviewed_movies(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalog rows whose key is null or names no review movie."""
    movies = reviews.select("movie").distinct()
    return _keyed_catalog(catalog).join(movies, "movie", "left_anti").select("name", "year", "rating")


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most prolific usernames with their counts and mean score."""
    stats = reviews.groupBy("username").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("movie").alias("movies"),
        F.avg("rating").alias("avg_rating"),
    )
    top = stats.orderBy(F.col("reviews").desc(), F.col("username").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("reviews").desc(), F.col("username").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "username", "reviews", "movies", "avg_rating")


def user_genre_preferences(reviews: DataFrame, catalog: DataFrame, reviews_per_task: int = 100_000) -> DataFrame:
    """Per reviewer and catalog genre: count and mean of rated reviews.

    Each review row meets every catalog row of its key and explodes there. The
    reviews of one movie are dealt to several tasks by user. A task holds the users
    and genres of its reviews in memory, so the number of tasks grows with the reviews.
    """
    tasks = max(reviews.sparkSession.sparkContext.defaultParallelism, reviews.count() // reviews_per_task)
    rated = reviews.where(F.col("rating").isNotNull() & F.col("username").isNotNull()).select(
        "movie", "username", "rating"
    )
    keyed = _keyed_catalog(catalog).select("movie", "genres").where(F.col("movie").isNotNull())
    matched = salted_join(rated, keyed, ["movie"], "inner", ["username"], tasks=tasks)
    return (
        matched.select("username", "rating", F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("username", "genre")
        .agg(F.count(F.lit(1)).alias("rated"), F.avg("rating").alias("avg_rating"))
    )


def review_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per movie and non-null score, the number of reviews giving it."""
    return (
        reviews.where(F.col("rating").isNotNull())
        .groupBy("movie", "rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_volume_by_year(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews and mean score by the release year of the reviewed movie.

    Reviews are reduced per movie key before the join; a key matching several
    catalog rows counts once per row, as if each review were joined.
    """
    per_movie = reviews.groupBy("movie").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("r"), F.sum("rating").alias("s")
    )
    keyed = _keyed_catalog(catalog).select("movie", "year").where(F.col("movie").isNotNull())
    joined = keyed.join(per_movie, "movie", "inner")
    return joined.groupBy("year").agg(
        F.sum("n").alias("reviews"),
        F.sum("r").alias("rated"),
        F.try_divide(F.sum("s"), F.sum("r")).cast("double").alias("avg_rating"),
        F.count(F.lit(1)).alias("movies"),
    )


def review_catalog_gap(reviews: DataFrame, catalog: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies whose reviewers' mean score departs most from the
    catalog rating (both on a ten-point scale)."""
    stats = reviews.groupBy("movie").agg(
        F.avg("rating").alias("review_mean"), F.count(F.lit(1)).alias("reviews")
    )
    joined = (
        _keyed_catalog(catalog)
        .join(stats, "movie", "inner")
        .where(F.col("review_mean").isNotNull() & F.col("rating").isNotNull())
        .select("name", "year", "rating", "review_mean", "reviews", (F.col("review_mean") - F.col("rating")).alias("gap"))
    )
    order = [F.abs("gap").desc(), F.col("name").asc(), F.col("year").asc()]
    top = joined.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name",
        "year",
        "rating",
        "review_mean",
        "reviews",
        "gap",
    )


def review_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Per word: how many review rows use it and how often it occurs.

    Words are maximal runs of Unicode letters, each lower-cased. Every row emits
    each of its words once as an occurrence and each distinct word once more
    as a use; one explode and one partial aggregate give both counts.
    """
    words = reviews.select(letter_words("review").alias("w"))
    tagged = F.concat(
        F.transform("w", lambda x: F.struct(x.alias("word"), F.lit(False).alias("use"))),
        F.transform(F.array_distinct("w"), lambda x: F.struct(x.alias("word"), F.lit(True).alias("use"))),
    )
    hits = words.select(F.explode(tagged).alias("h")).select("h.word", "h.use")
    return hits.groupBy("word").agg(
        F.count_if("use").alias("reviews"), F.count_if(~F.col("use")).alias("occurrences")
    )


def duplicate_review_texts(reviews: DataFrame, min_length: int = 20) -> DataFrame:
    """Review texts (trimmed, lower-cased) posted in at least two distinct
    (movie, username) pairs.

    Everything is counted by a 256-bit digest of the text. Only texts that
    qualify are shuffled in full, once per task.
    """
    form = F.lower(strip_white_space("review"))
    keyed = (
        reviews.select(form.alias("text"), "movie", "username")
        .where(F.length("text") >= min_length)
        .withColumn("_digest", F.sha2("text", 256))
    )
    pairs = keyed.groupBy("_digest", "movie", "username").agg(F.count(F.lit(1)).alias("_n"))
    counted = (
        pairs.groupBy("_digest")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("movie").alias("movies"),
            F.count_distinct("username").alias("users"),
        )
        .where(F.col("pairs") >= 2)
    )
    texts = keyed.join(counted.select("_digest"), "_digest", "left_semi").groupBy("_digest").agg(F.first("text").alias("text"))
    return texts.join(counted, "_digest").select("text", "rows", "pairs", "movies", "users")


def approx_rating_quantiles(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Median and 90th percentile of review scores per catalog genre.

    Reviews are counted per movie and score before they meet the catalog, so a
    much-reviewed movie is a few rows there. A genre's quantile is its smallest
    score that the running count carries far enough, which leaves no error.
    """
    scores = reviews.where(F.col("rating").isNotNull()).groupBy("movie", "rating").agg(F.count(F.lit(1)).alias("n"))
    keyed = _keyed_catalog(catalog).select("movie", F.explode(genre_tokens("genres")).alias("genre"))
    counts = scores.join(keyed, "movie").groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    genre = Window.partitionBy("genre")
    running = counts.select(
        "genre", "rating", F.sum("n").over(genre.orderBy("rating")).alias("upto"), F.sum("n").over(genre).alias("all")
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("rating")))

    return running.groupBy("genre").agg(F.max("all").alias("n"), quantile(50).alias("median"), quantile(90).alias("p90"))
