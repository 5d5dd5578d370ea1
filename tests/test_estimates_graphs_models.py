"""Estimates within their stated error, graph components against a
union-find, and models against their baselines and a brute-force ranking."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.expected_sql import read_sql
from cinelytics.plans import ingest, models
from cinelytics.plans import review_reports as rev

from .conftest import data_root
from .sqlcheck import run_sql


def tables(folder="sf0.01"):
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_estimate_within_error(spark, folder):
    est = jobs.approx_distinct_raters(spark, tables(folder)).toPandas()
    exact = run_sql(read_sql("exact_distinct_raters"), tables(folder))
    both = est.merge(exact, on="movie_id", suffixes=("", "_exact"))
    assert len(both) == len(est) == len(exact)
    assert (both["ratings"] == both["ratings_exact"]).all()
    err = (both["distinct_users"] - both["distinct_users_exact"]).abs()
    assert (err <= (0.05 * both["distinct_users_exact"]).clip(lower=1)).all()


def test_rating_quantiles_meet_rank_bounds(spark):
    t = tables()
    reviews, catalog = jobs.ingest_reviews(spark, t), jobs.ingest_catalog(spark, t)
    got = rev.approx_rating_quantiles(reviews, catalog).toPandas().set_index("genre")
    keyed = catalog.withColumn("movie", F.concat(F.translate("name", ":#", "--"), F.lit(" "), F.col("year").cast("string")))
    values = (
        reviews.where("rating IS NOT NULL")
        .join(keyed.select("movie", "genres"), "movie")
        .select("rating", F.explode(F.filter(F.split(F.regexp_replace("genres", r"\s", ""), ";"), lambda x: x != "")).alias("genre"))
        .toPandas()
    )
    for genre, group in values.groupby("genre"):
        v, n = group["rating"], len(group)
        assert got.loc[genre, "n"] == n
        for col, q in (("median", 0.5), ("p90", 0.9)):
            x = got.loc[genre, col]
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n and (v <= x).sum() >= q * n - 0.01 * n


def test_heavy_hitters_are_exactly_the_one_percent_titles(spark):
    decoded = jobs.decode_rating_events(spark, tables()).where("original_title IS NOT NULL").toPandas()
    share = decoded["original_title"].value_counts() / len(decoded)
    got = jobs.heavy_hitter_titles(spark, tables()).toPandas().set_index("original_title")
    assert set(got.index) == set(share[share >= 0.01].index)


def test_graph_components_match_union_find(spark):
    log = spark.read.parquet(f"{tables()}/rating_log.parquet").where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    pairs = log.select("user_id", "movie_id").distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in pairs:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for u, m in pairs:
        members[find(("m", m))].append((u, m))
    expected = {}
    for group in members.values():
        movies = {m for _, m in group}
        users = {u for u, _ in group}
        for m in movies:
            expected[m] = (min(movies), len(movies), len(users))
    got = {r["movie_id"]: (r["component"], r["movies"], r["users"]) for r in jobs.rating_graph_components(spark, tables()).collect()}
    assert got == expected


def test_recommendations_beat_movie_means_and_rank_exactly(spark):
    log = spark.read.parquet(f"{tables()}/rating_log.parquet")
    recs, report = models.movie_recommendations(log)
    assert report.model <= 0.98 * report.baseline
    train, _ = models._rating_split(log)
    mu, movie, user = models.fit_rating_biases(train)
    # Brute force: score every (user, training movie) pair the user has not rated.
    movies = movie.toPandas()
    users = user.toPandas()
    rated = train.select("user_id", "movie_id").distinct().toPandas()
    rated_by = rated.groupby("user_id")["movie_id"].apply(set).to_dict()
    ordered = movies.sort_values(["movie_bias", "movie_id"], ascending=[False, True])
    expected = {}
    for uid in users["user_id"]:
        seen = rated_by.get(uid, set())
        picks = [m for m in ordered["movie_id"] if m not in seen][:10]
        expected[uid] = picks
    got = recs.orderBy("user_id", "rank").toPandas().groupby("user_id")["movie_id"].apply(list).to_dict()
    assert got == expected


def test_sentiment_and_catalog_models_meet_their_bars(spark, scratch):
    t = tables("sf0.1")
    scored, auc = models.review_sentiment_model(jobs.ingest_reviews(spark, t), scratch + "/sentiment")
    assert auc.model >= 0.70
    assert scored.where("score < 0 OR score > 1").count() == 0
    assert models.load_sentiment_model(scratch + "/sentiment") is not None
    predicted, rmse = models.catalog_rating_model(jobs.ingest_catalog(spark, t))
    assert rmse.model <= 0.97 * rmse.baseline
    held = jobs.ingest_catalog(spark, t).where("rating IS NOT NULL AND year IS NOT NULL AND year % 5 = 0").count()
    assert predicted.count() == held


def test_clusters_cover_every_movie(spark):
    catalog = ingest.ingest_catalog(spark.read.parquet(f"{tables()}/movie_catalog.parquet"))
    out = models.movie_clusters(catalog, k=4)
    assert out.count() == catalog.count()
    assert out.agg(F.min("cluster"), F.max("cluster")).first() == (0, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_genre_names_match_literal_parsing(spark, folder):
    import ast

    decoded = jobs.decode_rating_events(spark, tables(folder)).select("partition", "offset", "genres").collect()
    expected = []
    for row in decoded:
        try:
            items = ast.literal_eval(row["genres"]) if row["genres"] is not None else None
        except (ValueError, SyntaxError):
            items = None
        if not isinstance(items, list) or not all(isinstance(o, dict) for o in items):
            continue
        for pos, obj in enumerate(items, start=1):
            raw_id = obj.get("id")
            whole = isinstance(raw_id, int) or (isinstance(raw_id, float) and raw_id.is_integer())
            name = obj.get("name")
            expected.append((row["partition"], row["offset"], pos, int(raw_id) if whole else None,
                             None if name is None else str(name)))
    got = [tuple(r) for r in jobs.event_genre_names(spark, tables(folder)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
