"""Catalog movies that orphaned review files most likely mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import movie_key
from cinelytics.operators.edit_join import within_edits
from cinelytics.plans.review_reports import orphan_review_movies


def match_orphan_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(movie, reviews, name, year, edits)``: every orphaned review movie with its nearest catalog row.

    Keys are compared in lower case. The year must agree, and at most two edits may
    part them. Of several rows the one with the fewest edits, then the most raters,
    then the first name is taken; a movie without any keeps nulls.
    """
    orphans = orphan_review_movies(reviews, catalog).select("movie", "reviews")

    def comparable(df: DataFrame) -> DataFrame:
        key = F.lower("movie")
        return df.withColumn("year_end", F.right(key, F.lit(5))).withColumn("stem", F.substr(key, F.lit(1), F.greatest(F.length(key) - 5, F.lit(0))))

    keyed = catalog.select("name", "year", "num_raters", movie_key("name", "year").alias("movie")).where("movie is not null")
    keyed = keyed.withColumn("id", F.struct("name", "year", "num_raters"))  # the catalog has one row per name and year
    near = within_edits(comparable(orphans), comparable(keyed), ["year_end"], "stem")
    order = F.struct("edits", F.col("id.num_raters").isNull(), -F.col("id.num_raters"), "id.name")
    best = near.groupBy("movie").agg(F.min_by(F.struct("id.name", "id.year", "edits"), order).alias("best"))
    return orphans.join(best, "movie", "left").select("movie", "reviews", "best.name", "best.year", "best.edits")
