"""Merging a later delivery into stored reviews. All rows are made up for the tests."""

from cinelytics.plans.ingest import merge_review_delivery, update_stored_reviews
from cinelytics.schemas import REVIEWS
from cinelytics.sinks.batch import write_partitioned
from cinelytics.sources.tables import read_stored_reviews

STORED = [
    ("ann", 3, None, "old", "A 2001"),
    ("ann", 4, None, "old too", "A 2001"),
    ("Ann", 5, None, "other case", "A 2001"),
    (None, 1, None, "nameless", "A 2001"),
    ("bob", 2, None, "same", "B 2002"),
    ("bob", 2, None, "same", "B 2002"),
]
DELIVERY = [
    ("ann", 9, None, "new", "A 2001"),
    ("ann", 9, None, "new", "A 2001"),
    (None, 7, None, "set aside", "A 2001"),
    ("cat", 8, None, "first", "C 2003"),
]
MERGED = STORED[2:] + DELIVERY[:2] + DELIVERY[3:]


def rows(df):
    return sorted((tuple(r) for r in df.select("username", "rating", "title", "review", "movie").collect()), key=repr)


def test_delivery_replaces_the_same_users_reviews(spark):
    stored, delivery = (
        spark.createDataFrame(r, "username string, rating int, title string, review string, movie string")
        for r in (STORED, DELIVERY)
    )
    once = merge_review_delivery(stored, delivery)
    assert rows(once) == sorted(MERGED, key=repr)
    assert rows(merge_review_delivery(once, delivery)) == rows(once)
    assert rows(merge_review_delivery(stored, delivery.where("false"))) == rows(stored)
    assert set(once.columns) == set(REVIEWS.names)


def test_stored_table_is_updated_only_where_named(spark, scratch):
    stored, delivery = (
        spark.createDataFrame(r, "username string, rating int, title string, review string, movie string")
        for r in (STORED, DELIVERY)
    )
    path, aside = f"{scratch}/reviews", f"{scratch}/aside"
    write_partitioned(stored, path, "movie")

    def files_of_b():
        return sorted(f for f in read_stored_reviews(spark, path).inputFiles() if "movie=B" in f)

    before = files_of_b()
    for _ in range(2):
        update_stored_reviews(spark, path, delivery, aside)
        assert rows(read_stored_reviews(spark, path)) == sorted(MERGED, key=repr)
    assert before and files_of_b() == before
    assert [r.review for r in spark.read.parquet(aside).collect()] == ["set aside"]


def test_known_columns_spare_a_listing_of_all_folders(spark, scratch):
    rows = spark.range(80).selectExpr("'ann' username", "7 rating", "'t' title", "'made up' review", "string(id) movie")
    write_partitioned(rows, f"{scratch}/many", "movie")
    jobs = {}
    for columns in (rows.schema, None):
        spark.sparkContext.setJobGroup(f"list {columns is None}", "")
        stored = read_stored_reviews(spark, f"{scratch}/many", columns=columns)
        jobs[columns is None] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"list {columns is None}"))
        assert stored.schema["movie"].dataType == rows.schema["movie"].dataType and stored.count() == 80
    assert jobs[False] == 1 < jobs[True]
