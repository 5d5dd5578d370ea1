"""Every report and job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the five raw inputs as Parquet tables:
``movie_catalog``, ``movie_reviews``, ``movie_meta``, ``rating_log`` and
``rating_events``. Catalog and review reports read the ingested form, which is
computed in the same plan here; a deployment that stores the ingested tables
(see :mod:`cinelytics.plans.ingest`) passes those to the report functions of
:mod:`cinelytics.plans` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.config import fresh_dir
from cinelytics.plans import catalog_reports as cat
from cinelytics.plans import event_reports as ev
from cinelytics.plans import indexing, ingest
from cinelytics.plans import meta_reports as meta
from cinelytics.plans import rating_reports as rat
from cinelytics.plans import review_reports as rev
from cinelytics.plans import erasure, orphan_matches, review_duplicates, review_figures, review_search, scorecards
from cinelytics.schemas import REVIEWS
from cinelytics.sinks.batch import write_json, write_many_folders, write_partitioned
from cinelytics.sources.tables import RawTables, read_stored_catalog, read_stored_reviews
from cinelytics.streaming import jobs as stream_jobs
from cinelytics.streaming import queries


def _catalog(t: RawTables) -> DataFrame:
    return ingest.ingest_catalog(t.catalog)


def _reviews(t: RawTables) -> DataFrame:
    return ingest.ingest_reviews(t.reviews)


def _published(report: DataFrame, name: str) -> DataFrame:
    """The report as published to a JSON folder and a search index, below a fresh folder of the shared checkpoint folder."""
    return indexing.publish_report(report, name, fresh_dir(report.sparkSession, "reports"))


# Ingest and cleaning ---------------------------------------------------------


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as stored partitioned by year, in a fresh folder below the shared checkpoint folder."""
    cleaned, path = _catalog(RawTables(spark, tables_dir)), fresh_dir(spark, "catalog")
    write_partitioned(cleaned, path, "year")
    return read_stored_catalog(spark, path).select(cleaned.columns)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews as stored partitioned by movie, in a fresh folder below the shared checkpoint folder."""
    cleaned, path = _reviews(RawTables(spark, tables_dir)), fresh_dir(spark, "reviews")
    write_many_folders(cleaned, path, "movie")
    return read_stored_reviews(spark, path, columns=cleaned.schema).select(cleaned.columns)


def latest_movie_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.latest_movie_meta(RawTables(spark, tables_dir).meta)


def clean_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete log rows; incomplete rows are written to a quarantine table in
    a fresh folder below the shared checkpoint folder."""
    good, quarantine = ingest.split_rating_log(RawTables(spark, tables_dir).rating_log)
    quarantine.write.parquet(fresh_dir(spark, "quarantine/rating_log"))
    return good


def enriched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return ingest.enriched_ratings(t.rating_log, t.meta)


def build_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages built from the ratings log, as published to files that the event readers take in."""
    t, path = RawTables(spark, tables_dir), fresh_dir(spark, "published_events")
    ingest.write_rating_events(ingest.build_rating_events(t.rating_log, t.meta), path)
    return spark.read.parquet(path).selectExpr("string(key) as key", "string(value) as value", "timestamp")


def decode_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_rating_events(RawTables(spark, tables_dir).events)


def load_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews of raw CSV files, as stored partitioned by movie.

    The table and the broken records set aside lie in fresh folders below the
    shared checkpoint folder.
    """
    path = fresh_dir(spark, "review_files")
    ingest.load_review_texts(RawTables(spark, tables_dir).review_files, path, fresh_dir(spark, "quarantine/review_files"))
    return read_stored_reviews(spark, path, columns=REVIEWS)


def merge_review_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews after the delivery ``review_reposts`` is merged into them.

    The table and the quarantined delivery rows lie in fresh folders below the
    shared checkpoint folder.
    """
    t = RawTables(spark, tables_dir)
    path = fresh_dir(spark, "reviews")
    write_many_folders(_reviews(t), path, "movie")
    ingest.update_stored_reviews(
        spark, path, ingest.ingest_reviews(t.review_reposts), fresh_dir(spark, "quarantine/reviews")
    )
    return read_stored_reviews(spark, path, columns=REVIEWS)


def refresh_review_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, the review figures before and after the delivery ``review_reposts``.

    Stored reviews, their figures and the three review reports in their new state lie
    in one fresh folder below the shared checkpoint folder.
    """
    t, work = RawTables(spark, tables_dir), fresh_dir(spark, "review_figures")
    reviews, figures = f"{work}/reviews", f"{work}/figures"
    write_many_folders(_reviews(t), reviews, "movie")
    review_figures.store_review_figures(read_stored_reviews(spark, reviews, columns=REVIEWS), figures)
    delivery = ingest.ingest_reviews(t.review_reposts)
    version = review_figures.refresh_review_figures(spark, reviews, figures, delivery, f"{work}/quarantine")
    for name, report in review_figures.reports_from_figures(review_figures.read_review_figures(spark, figures), _catalog(t)).items():
        write_json(report, f"{work}/reports/{name}")
    return review_figures.refreshed_movies(spark, figures, version)


def search_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best reviews for the default words, from an index in a fresh folder below the shared checkpoint folder."""
    index = fresh_dir(spark, "review_search")
    review_search.index_reviews(_reviews(RawTables(spark, tables_dir)), index)
    return review_search.search_reviews(spark, index)


def erase_user_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed when the default person is erased from copies of the tables below the shared checkpoint folder."""
    t, work = RawTables(spark, tables_dir), fresh_dir(spark, "erasure/tables")
    reviews, ratings, events = (f"{work}/{name}" for name in ("reviews", "ratings", "events"))
    write_many_folders(_reviews(t), reviews, "movie")
    erasure.store_by_user(t.rating_log, F.col("user_id"), ratings)
    erasure.store_by_user(t.events, erasure.user_of_key(), events)
    return erasure.erase_user_data(spark, reviews, ratings, events)


def link_movie_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return scorecards.link_movie_tables(t.meta, _catalog(t))


def movie_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return scorecards.movie_scorecard(t.meta, _catalog(t), _reviews(t), t.rating_log, t.events)


def rating_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.rating_user_retention(RawTables(spark, tables_dir).rating_log)


# Catalog reports -------------------------------------------------------------


def movies_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(cat.movies_in_year(_catalog(RawTables(spark, tables_dir))), "movies_in_year")


def genre_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(cat.genre_avg_rating(_catalog(RawTables(spark, tables_dir))), "genre_avg_rating")


def genre_avg_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(cat.genre_avg_runtime(_catalog(RawTables(spark, tables_dir))), "genre_avg_runtime")


def runtime_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(cat.runtime_extremes(_catalog(RawTables(spark, tables_dir))), "runtime_extremes")


def search_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(cat.search_movies(_catalog(RawTables(spark, tables_dir))), "search_movies")


def catalog_genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_genre_tokens(RawTables(spark, tables_dir).catalog)


def catalog_runtime_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_runtime_minutes(RawTables(spark, tables_dir).catalog)


def catalog_movie_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_movie_keys(RawTables(spark, tables_dir).catalog)


def catalog_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_duplicate_keys(RawTables(spark, tables_dir).catalog)


def movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.movies_per_year(_catalog(RawTables(spark, tables_dir)))


def genre_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.genre_year_rollup(_catalog(RawTables(spark, tables_dir)))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.top_movies_per_genre(_catalog(RawTables(spark, tables_dir)))


def genre_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.genre_rating_trend(_catalog(RawTables(spark, tables_dir)))


def runtime_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.runtime_band_stats(_catalog(RawTables(spark, tables_dir)))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.genre_cooccurrence(_catalog(RawTables(spark, tables_dir)))


# Review reports --------------------------------------------------------------


def movie_reviews_at_least(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(rev.movie_reviews_at_least(_reviews(RawTables(spark, tables_dir))), "movie_reviews_at_least")


def user_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(rev.user_reviews(_reviews(RawTables(spark, tables_dir))), "user_reviews")


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(rev.review_length_stats(_reviews(RawTables(spark, tables_dir))), "review_length_stats")


def review_vs_catalog_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return _published(rev.review_vs_catalog_rating(_reviews(t), _catalog(t)), "review_vs_catalog_rating")


def genre_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return _published(rev.genre_review_stats(_reviews(t), _catalog(t)), "genre_review_stats")


def review_movie_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.review_movie_names(RawTables(spark, tables_dir).reviews)


def orphan_review_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.orphan_review_movies(_reviews(t), _catalog(t))


def unreviewed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.unreviewed_movies(_catalog(t), _reviews(t))


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.top_reviewers(_reviews(RawTables(spark, tables_dir)))


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.user_genre_preferences(_reviews(t), _catalog(t))


def review_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.review_rating_histogram(_reviews(RawTables(spark, tables_dir)))


def review_volume_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.review_volume_by_year(_reviews(t), _catalog(t))


def review_catalog_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.review_catalog_gap(_reviews(t), _catalog(t))


def review_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.review_term_frequencies(_reviews(RawTables(spark, tables_dir)))


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rev.duplicate_review_texts(_reviews(RawTables(spark, tables_dir)))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rev.approx_rating_quantiles(_reviews(t), _catalog(t))


# Ratings log and metadata reports -------------------------------------------


def rating_log_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rat.rating_log_movie_stats(t.rating_log, t.meta)


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.user_rating_stats(RawTables(spark, tables_dir).rating_log)


def unknown_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return rat.unknown_movie_ratings(t.rating_log, t.meta)


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.daily_rating_counts(RawTables(spark, tables_dir).rating_log)


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.approx_distinct_raters(RawTables(spark, tables_dir).rating_log)


def movie_earning_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.movie_earning_percentage(RawTables(spark, tables_dir).meta)


def meta_genre_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.meta_genre_finance(RawTables(spark, tables_dir).meta)


def production_company_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.production_company_stats(RawTables(spark, tables_dir).meta)


def language_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.language_stats(RawTables(spark, tables_dir).meta)


def release_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.release_year_trends(RawTables(spark, tables_dir).meta)


def title_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return meta.title_match_report(t.meta, _catalog(t))


# Stored rating messages, as a batch -----------------------------------------


def event_genre_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_genre_names(RawTables(spark, tables_dir).events)


def event_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_user_activity(RawTables(spark, tables_dir).events)


def heavy_hitter_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.heavy_hitter_titles(RawTables(spark, tables_dir).events)


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.late_event_audit(RawTables(spark, tables_dir).events)


# Streaming queries over the rating messages ---------------------------------


def rating_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return stream_jobs.run_rating_deviation(spark, t.events_path(), _catalog(t))


def user_window_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_user_window_rating(spark, RawTables(spark, tables_dir).events_path())


def title_window_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_title_window_rating(spark, RawTables(spark, tables_dir).events_path())


def genre_window_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_genre_window_rating(spark, RawTables(spark, tables_dir).events_path())


def top_earning_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_top_earning_titles(spark, RawTables(spark, tables_dir).events_path())


def title_earning_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_title_earning_leaderboard(spark, RawTables(spark, tables_dir).events_path())


def title_sliding_window_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_title_sliding_window_rating(spark, RawTables(spark, tables_dir).events_path())


def approx_window_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_approx_window_distinct_users(spark, RawTables(spark, tables_dir).events_path())


def event_catalog_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return stream_jobs.run_event_catalog_match_rate(spark, t.events_path(), _catalog(t))


def user_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_user_rating_sessions(spark, RawTables(spark, tables_dir).events_path())


def window_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_window_top_titles(spark, RawTables(spark, tables_dir).events_path())


def title_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_title_running_totals(spark, RawTables(spark, tables_dir).events_path())


def dedupe_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_dedupe_rating_events(spark, RawTables(spark, tables_dir).events_path())


def review_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearly equal reviews among the first delivery and the later one."""
    t = RawTables(spark, tables_dir)
    return review_duplicates.review_near_duplicates(_reviews(t).unionByName(ingest.ingest_reviews(t.review_reposts)))


def match_orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return orphan_matches.match_orphan_reviews(_reviews(t), _catalog(t))


def rapid_rater_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_rapid_rater_alerts(spark, RawTables(spark, tables_dir).events_path())


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_current_ratings(spark, RawTables(spark, tables_dir).rating_log, RawTables(spark, tables_dir).events_path())


def title_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_title_window_corrections(spark, RawTables(spark, tables_dir).events_path())


def archive_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.run_archive_rating_events(spark, RawTables(spark, tables_dir).events_path())


# Graphs, models and the report suite -----------------------------------------


def rating_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.rating_graph_components(RawTables(spark, tables_dir).rating_log)


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinelytics.plans.models import movie_recommendations as fit

    return fit(RawTables(spark, tables_dir).rating_log, fresh_dir(spark, "models/movie_recommendations"))[0]


def review_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinelytics.plans.models import review_sentiment_model as fit

    return fit(_reviews(RawTables(spark, tables_dir)), fresh_dir(spark, "models/review_sentiment"))[0]


def catalog_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinelytics.plans.models import catalog_rating_model as fit

    return fit(_catalog(RawTables(spark, tables_dir)), fresh_dir(spark, "models/catalog_rating"))[0]


def movie_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinelytics.plans.models import movie_clusters as fit

    return fit(_catalog(RawTables(spark, tables_dir)))


def batch_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinelytics.plans.suite import run_report_suite

    t = RawTables(spark, tables_dir)
    return run_report_suite(spark, t.catalog, t.reviews, fresh_dir(spark, "report_suite"))


def index_report_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten catalog and review reports and two window streams, as published to search indexes."""
    t = RawTables(spark, tables_dir)
    work = fresh_dir(spark, "indexing")
    write_partitioned(_catalog(t), f"{work}/catalog", "year")
    ingest.ingest_reviews(t.reviews).write.parquet(f"{work}/reviews")
    streams = {
        name: (query(stream_jobs.decoded_stream(spark, t.events_path())), stream_jobs.ROW_IDS[name])
        for name, query in (("user_window_rating", queries.user_window_rating), ("title_window_rating", queries.title_window_rating))
    }
    return indexing.index_report_results(spark, read_stored_catalog(spark, f"{work}/catalog"), spark.read.parquet(f"{work}/reviews"), streams, work)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rat.similar_movies(RawTables(spark, tables_dir).rating_log)
