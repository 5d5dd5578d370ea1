"""Values that must not pass, shift columns or end a job. All inputs are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from cinelytics.functions.payload import decode_payload, to_bigint, to_double
from cinelytics.plans.ingest import run_ingest_reviews
from cinelytics.sources.tables import read_review_files, read_stored_reviews


def test_only_one_complete_object_is_a_payload(spark):
    good = ['{"id":7}', ' {"id":7, "popularity": NaN} ']
    bad = ['{"id":7} trailing', '{"id":7}{"id":8}', "{'id':7}", '{"id":7}]', '{"id":7', "7", "", None]
    values = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r.id for r in values.select(*decode_payload("value")).collect()] == [7, 7] + [None] * len(bad)


def test_numbers_are_decimal_text(spark):
    texts = ["4.5d", "0x1p3", "1.9999999", "-1.9999999", "3.0E7", "30000000.0", "NaN", "", None, "1e400", "9" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_bigint(F.col("t")), to_double(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, 1, -1, 30000000, 30000000] + [None] * 5
    assert [r[1] for r in rows] == [None, None, 1.9999999, -1.9999999, 3e7, 3e7, None, None, None, None, float("9" * 30)]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)


def test_review_files_go_by_their_header(spark, scratch):
    write(f"{scratch}/a", "Some Film 2001.csv", 'username,rating,review\nann,7,"two\nlines"\n')
    assert [tuple(r) for r in read_review_files(spark, f"{scratch}/a").collect()] == [
        ("Some Film 2001.csv", "ann", "7", None, "two\nlines")
    ]
    run_ingest_reviews(spark, f"{scratch}/a", f"{scratch}/stored")
    stored = read_stored_reviews(spark, f"{scratch}/stored").select("movie", "username", "rating", "review").collect()
    assert [tuple(r) for r in stored] == [("Some Film 2001", "ann", 7, "two\nlines")]
    write(f"{scratch}/b", "x.csv", "title,extra,username,rating,review\nT,e,bob,3,fine\n")
    assert [tuple(r) for r in read_review_files(spark, f"{scratch}/b").collect()] == [("x.csv", "bob", "3", "T", "fine")]
    write(f"{scratch}/b", "y.csv", "rating,username,title,review,extra\n3,bob,T,fine,e\n")
    with pytest.raises(Exception):
        read_review_files(spark, f"{scratch}/b").collect()
