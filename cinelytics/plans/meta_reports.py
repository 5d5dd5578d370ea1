"""Reports over the movie metadata table (latest version of each id)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.payload import parse_object_list
from cinelytics.functions.text import release_year
from cinelytics.plans.ingest import latest_movie_meta


def _positive(c: str) -> F.Column:
    """The value when it is above 0 and not NaN (Spark ranks NaN above all)."""
    col = F.col(c)
    return F.when((col > 0) & ~F.isnan(col.cast("double")), col)


def _revenue() -> F.Column:
    return F.when(~F.isnan("revenue"), F.col("revenue"))


def earning_percentage() -> F.Column:
    """Revenue as a percentage of budget; null when the budget is null or 0 or the revenue is null or NaN."""
    return F.when((F.col("budget") != 0) & _revenue().isNotNull(), _revenue() / F.col("budget") * 100)


def movie_earning_percentage(meta: DataFrame) -> DataFrame:
    """Revenue as a percentage of budget per movie; 100 is break-even."""
    return latest_movie_meta(meta).select(
        "id", "original_title", "budget", _revenue().alias("revenue"), earning_percentage().alias("earning_percentage")
    )


def _names(list_column: str) -> F.Column:
    """Distinct non-null ``name`` values of a list of objects."""
    names = F.transform(parse_object_list(list_column), lambda o: o.getItem("name"))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def meta_genre_finance(meta: DataFrame) -> DataFrame:
    """Movies, budgeted movies, total budget and revenue per genre name."""
    latest = latest_movie_meta(meta)
    rows = latest.select(F.explode(_names("genres")).alias("genre"), "budget", "revenue")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(_positive("budget")).alias("budgeted"),
        F.coalesce(F.sum(_positive("budget")), F.lit(0).cast("bigint")).alias("total_budget"),
        F.coalesce(F.sum(_positive("revenue")), F.lit(0.0)).alias("total_revenue"),
    )


def production_company_stats(meta: DataFrame) -> DataFrame:
    """Movies, total revenue and first and last release year per company."""
    latest = latest_movie_meta(meta)
    head = F.substring("release_date", 1, 4)
    year = F.when(head.rlike(r"^[0-9]{4}\z"), head.cast("int"))
    rows = latest.select(F.explode(_names("production_companies")).alias("company"), "revenue", year.alias("y"))
    return rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum(_positive("revenue")), F.lit(0.0)).alias("total_revenue"),
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
    )


def language_stats(meta: DataFrame) -> DataFrame:
    """Movies, mean vote and total votes per original language."""
    return (
        latest_movie_meta(meta)
        .groupBy("original_language")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.avg("vote_average").alias("avg_vote"),
            F.sum("vote_count").alias("total_votes"),
        )
    )


def release_year_trends(meta: DataFrame) -> DataFrame:
    """Movies, mean positive runtime and mean positive budget per release year."""
    latest = latest_movie_meta(meta).select(release_year("release_date").alias("year"), "runtime", "budget")
    return (
        latest.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.avg(_positive("runtime")).alias("avg_runtime"),
            F.avg(_positive("budget")).alias("avg_budget"),
        )
    )


def title_match_report(meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per metadata id: how many catalog rows its title equals, and their years.

    The catalog is reduced to one row per name before the lookup, so the join
    never multiplies metadata rows.
    """
    per_name = catalog.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("catalog_matches"), F.array_sort(F.collect_set("year")).alias("years")
    )
    latest = latest_movie_meta(meta).select("id", "original_title")
    joined = latest.join(per_name, latest["original_title"] == per_name["name"], "left")
    return joined.select(
        "id",
        "original_title",
        F.coalesce("catalog_matches", F.lit(0).cast("bigint")).alias("catalog_matches"),
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
    )
