"""One movie that holds most rows: results stay right and its rows are dealt to several tasks. All rows are made up for the tests."""

from pyspark.sql import functions as F

from cinelytics.plans import review_reports
from cinelytics.schemas import CATALOG

CATALOG_ROWS = [("Hot", 2001, "1h", "Drama; War;", 7.0, 5), ("Cold", 2002, "1h", "Drama;", 6.0, 5)]


def reviews(spark):
    """3,000 reviews of one movie by 300 users, 100 of another."""
    return spark.range(3100).select(
        F.when(F.col("id") < 3000, "Hot 2001").otherwise("Cold 2002").alias("movie"),
        F.concat(F.lit("user"), F.col("id") % 300).alias("username"),
        (F.col("id") % 10 + 1).cast("int").alias("rating"),
    )


def test_preferences_deal_one_movie_to_many_tasks(spark):
    catalog = spark.createDataFrame(CATALOG_ROWS, CATALOG)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = review_reports.user_genre_preferences(reviews(spark), catalog)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(movie" in plan and "_salt" in plan.split("hashpartitioning(movie")[1][:40]
        found = {(r.username, r.genre): (r.rated, r.avg_rating) for r in report.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(found) == 600 and found["user7", "War"] == (10, 8.0)
    assert sum(n for (_, genre), (n, _) in found.items() if genre == "Drama") == 3100


def test_quantiles_of_much_reviewed_genres(spark):
    report = review_reports.approx_rating_quantiles(reviews(spark), spark.createDataFrame(CATALOG_ROWS, CATALOG))
    assert {tuple(r) for r in report.collect()} == {("Drama", 3100, 5, 9), ("War", 3000, 5, 9)}


def test_user_genre_preferences_adds_tasks_with_the_reviews(spark):
    """A task's memory stays bounded: twice the reviews are joined by twice the tasks."""
    catalog = spark.createDataFrame([("A", 2001, "Drama; War")], "name string, year int, genres string")

    def joining(n: int) -> tuple[str, list]:
        reviews = spark.range(n).selectExpr("'A 2001' as movie", "concat('u', id % 7) as username", "int(id % 10) as rating")
        report = review_reports.user_genre_preferences(reviews, catalog, reviews_per_task=20)
        return report._jdf.queryExecution().toString(), report.collect()

    for n, tasks in ((1000, 50), (2000, 100)):
        plan, rows = joining(n)
        assert f", {tasks})" in plan and sum(r.rated for r in rows) == 2 * n
