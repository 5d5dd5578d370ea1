"""Reusable operators against their plain forms."""


def test_latest_meta_ranks_nan_popularity_lowest_and_keeps_nan_values(spark):
    from cinelytics.plans.ingest import latest_movie_meta
    from cinelytics.schemas import META

    nan = float("nan")
    base = (7, "tt1", 100, "[]", "en", "A", None, "/p", "[]", "2001-01-01", nan, 90.0, 7.0, 10)
    rows = [
        base[:6] + (nan,) + base[7:],
        base[:6] + (1.5,) + base[7:],
        base[:6] + (1.5,) + base[7:],
        base[:6] + (None,) + base[7:],
        (8,) + base[1:6] + (9.0,) + base[7:13] + (None,),
        (8,) + base[1:6] + (2.0,) + base[7:13] + (3,),
    ]
    out = {r["id"]: r for r in latest_movie_meta(spark.createDataFrame(rows, META)).collect()}
    assert len(out) == 2
    assert out[7]["popularity"] == 1.5 and out[7]["revenue"] != out[7]["revenue"]
    assert out[8]["vote_count"] == 3
