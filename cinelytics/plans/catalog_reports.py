"""Reports over the ingested catalog.

Every function takes the catalog as output by ``ingest_catalog`` (or the raw
catalog where noted) and returns a DataFrame; none reads a path or collects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.numbers import exact_mean, round_tenth_half_up
from cinelytics.functions.text import genre_tokens, movie_key, runtime_minutes
from cinelytics.operators.genres import explode_genres
from cinelytics.operators.topk import top_k_per_group


def movies_in_year(catalog: DataFrame, year: int = 2010) -> DataFrame:
    """Every catalog movie of one release year, all columns, year last.

    On a year-partitioned catalog the filter prunes all other directories.
    """
    cols = [c for c in catalog.columns if c != "year"] + ["year"]
    return catalog.where(F.col("year") == F.lit(int(year))).select(*cols)


def genre_avg_rating(catalog: DataFrame) -> DataFrame:
    """Mean catalog rating per genre token, rounded half up to one decimal.

    The mean is taken in decimal arithmetic, so a tie such as 7.25 does not
    depend on summation order.
    """
    return (
        explode_genres(catalog.select("genres", "rating"))
        .groupBy("genre")
        .agg(round_tenth_half_up(exact_mean(F.col("rating"))).alias("avg_rating"))
    )


def genre_avg_runtime(catalog: DataFrame) -> DataFrame:
    """Mean runtime in minutes per genre token, truncated to whole minutes.

    Runtime text is parsed with native expressions before the explode, so the
    whole pipeline stays in generated code.
    """
    minutes = catalog.select("genres", runtime_minutes("run_length").alias("minutes"))
    return (
        explode_genres(minutes)
        .groupBy("genre")
        .agg(F.avg("minutes").cast("int").alias("avg_run_length_in_minutes"))
    )


def runtime_extremes(catalog: DataFrame) -> DataFrame:
    """The shortest and the longest movie in one row, from one aggregate.

    Ties go to the smallest name (null smallest); rows without minutes are
    ignored; an empty input gives one row of nulls.
    """
    timed = catalog.select("name", runtime_minutes("run_length").alias("m")).where(F.col("m").isNotNull())
    return timed.agg(
        F.min_by("name", F.struct("m", "name")).alias("min_length_movie"),
        F.min("m").alias("min_length"),
        F.min_by("name", F.struct((-F.col("m")).alias("neg"), F.col("name"))).alias("max_length_movie"),
        F.max("m").alias("max_length"),
    )


def search_movies(
    catalog: DataFrame, genre: str | None = None, minutes: int | None = None, min_rating: float | None = None
) -> DataFrame:
    """Catalog movies matching every given criterion; ``None`` does not filter.

    ``genre`` must equal one of the row's tokens (a movie listing it twice
    appears twice); ``minutes`` must equal the parsed runtime; ``min_rating`` is
    an inclusive lower bound.
    """
    df = catalog
    if min_rating is not None:
        df = df.where(F.col("rating") >= F.lit(float(min_rating)))
    if minutes is not None:
        df = df.where(runtime_minutes("run_length") == F.lit(int(minutes)))
    if genre is not None:
        df = explode_genres(df, out="_token").where(F.col("_token") == F.lit(genre))
    return df.select("name", "year", "rating", "run_length", "genres")


def catalog_genre_tokens(raw_catalog: DataFrame) -> DataFrame:
    """One row per genre token of each raw catalog row, repeats kept."""
    return explode_genres(raw_catalog.select("name", "year", "genres")).select("name", "year", "genre")


def catalog_runtime_minutes(raw_catalog: DataFrame) -> DataFrame:
    """Each raw catalog row's runtime text converted to whole minutes."""
    return raw_catalog.select("name", "year", "run_length", runtime_minutes("run_length").alias("minutes"))


def catalog_movie_keys(raw_catalog: DataFrame) -> DataFrame:
    """Each raw catalog row with the text key that joins it to review files."""
    return raw_catalog.select("name", "year", movie_key("name", "year").alias("movie_key"))


def catalog_duplicate_keys(raw_catalog: DataFrame) -> DataFrame:
    """(name, year) pairs stored more than once, with how much copies differ.

    ``variants`` counts distinct whole rows; a whole row is hashed into one
    value so the distinct count is a single aggregate.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in raw_catalog.columns]), {"ignoreNullFields": "false"})
    return (
        raw_catalog.groupBy("name", "year")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(row).alias("variants"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("copies") > 1)
    )


def movies_per_year(catalog: DataFrame) -> DataFrame:
    """Number of movies, rated movies, mean rating and total raters per year."""
    return catalog.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.sum("num_raters").alias("total_raters"),
    )


def genre_year_rollup(catalog: DataFrame) -> DataFrame:
    """Token counts and mean rating by genre and year, with genre subtotals and
    a grand total (one ``rollup``)."""
    tokens = explode_genres(catalog.where(F.col("year").isNotNull()).select("genres", "year", "rating"))
    rolled = tokens.rollup("genre", "year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("genre_year"))
        .when(F.col("_gid") == 1, F.lit("genre"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "genre", "year", "movies", "avg_rating")


def top_movies_per_genre(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-rated movies of each genre token.

    Ties go to more raters (null last), then name and year ascending.
    """
    tokens = explode_genres(
        catalog.where(F.col("rating").isNotNull()).select("name", "year", "rating", "num_raters", "genres"),
        distinct=True,
    ).drop("genres")
    order = [
        F.col("rating").desc(),
        F.col("num_raters").desc_nulls_last(),
        F.col("name").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
    ]
    ranked = top_k_per_group(tokens, ["genre"], order, k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "name", "year", "rating", "num_raters")


def genre_rating_trend(catalog: DataFrame) -> DataFrame:
    """Mean rating per genre and year beside the genre's previous year.

    The window runs over the per-(genre, year) aggregate, which is small, not
    over the catalog rows.
    """
    per_year = (
        explode_genres(catalog.where(F.col("year").isNotNull()).select("genres", "year", "rating"))
        .groupBy("genre", "year")
        .agg(F.avg("rating").alias("avg_rating"))
    )
    w = Window.partitionBy("genre").orderBy("year")
    return per_year.select(
        "genre",
        "year",
        "avg_rating",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("avg_rating").over(w).alias("prev_avg_rating"),
    ).withColumn("change", F.col("avg_rating") - F.col("prev_avg_rating"))


def runtime_band_stats(catalog: DataFrame, band: int = 30) -> DataFrame:
    """Movies grouped into runtime bands of ``band`` minutes."""
    timed = catalog.select("rating", runtime_minutes("run_length").alias("m")).where(F.col("m").isNotNull())
    start = (F.floor(F.col("m") / band) * band).cast("int")
    return timed.groupBy(start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("m").alias("min_minutes"),
        F.max("m").alias("max_minutes"),
    )


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """How many movies list two different genres together.

    Pairs are formed from one movie's own distinct tokens (a handful), never
    across movies, and counted with a partial aggregate.
    """
    tokens = F.array_sort(F.array_distinct(genre_tokens("genres")))
    movies = catalog.select(tokens.alias("t")).where(F.size("t") > 1)
    pairs = movies.select(F.posexplode("t").alias("i", "a"), "t").select(
        "a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("b")
    )
    return pairs.groupBy(F.col("a").alias("genre_a"), F.col("b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movies")
    )
