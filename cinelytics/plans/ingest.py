"""Ingest jobs: clean the raw inputs into the tables every report reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics import schemas
from cinelytics.config import fresh_dir
from cinelytics.functions.payload import parse_payload, typed_payload_fields
from cinelytics.functions.text import movie_from_file_name, parse_review_rating, strip_one_line_break
from cinelytics.operators.dedupe import keep_greatest
from cinelytics.operators.joins import salted_join
from cinelytics.sinks.batch import write_many_folders, write_partitioned
from cinelytics.sources.csv_text import split_csv_texts
from cinelytics.sources.tables import read_catalog_csv, read_review_files, read_stored_reviews


def ingest_catalog(raw: DataFrame) -> DataFrame:
    """One catalog row per exact ``(name, year)``.

    The survivor has the greatest ``num_raters``, then the greatest rating,
    run_length and genres (null lowest, text by code point); columns beyond the
    six known ones pass through and settle any remaining tie.
    """
    order = [F.col("num_raters"), F.col("rating"), F.col("run_length"), F.col("genres")]
    return keep_greatest(raw, ["name", "year"], order)


def ingest_reviews(raw: DataFrame) -> DataFrame:
    """Review rows with a typed rating and the movie key of their file.

    ``username`` and ``title`` lose one trailing line break left by a split
    record; ``rating`` becomes an int when it is digits, else null; ``movie`` is
    the file name without ``.csv`` and with ``:``/``#`` mapped to ``-``.
    """
    return raw.select(
        strip_one_line_break("username").alias("username"),
        parse_review_rating("rating").alias("rating"),
        strip_one_line_break("title").alias("title"),
        F.col("review"),
        movie_from_file_name("file_name").alias("movie"),
    )


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def latest_movie_meta(meta: DataFrame) -> DataFrame:
    """One metadata row per id: the most recent version, judged by vote count.

    Ties go to the greatest popularity (NaN and null lowest), then to the
    greatest remaining columns in table order. Values pass unchanged.
    """
    order = [F.col("vote_count"), _nan_to_null(F.col("popularity"))] + [
        F.col(c) for c in schemas.META_COLUMNS if c not in ("id", "vote_count", "popularity")
    ]
    return keep_greatest(meta.select(*schemas.META_COLUMNS), ["id"], order)


def split_rating_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete log rows with a typed time, and the incomplete rows set aside.

    A row is complete when user, movie and rating are all present. The two parts
    together hold every input row exactly once.
    """
    complete = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    good = log.where(complete).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_time")
    )
    quarantine = log.where(~complete)
    return good, quarantine


def clean_rating_log(log: DataFrame) -> DataFrame:
    """The complete rows of :func:`split_rating_log`."""
    return split_rating_log(log)[0]


def write_clean_rating_log(log: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Store complete log rows and quarantine the incomplete ones."""
    good, quarantine = split_rating_log(log)
    good.write.mode("overwrite").parquet(good_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def enriched_ratings(log: DataFrame, meta: DataFrame) -> DataFrame:
    """Each log row with a known movie id, beside its movie's latest metadata.

    The metadata side is one row per id, so the join never multiplies log rows;
    rows with a null or unknown id drop.
    """
    latest = latest_movie_meta(meta).select(
        F.col("id").alias("movie_id"), "original_title", "genres", "budget", "revenue", "release_date"
    )
    ratings = log.select("user_id", "movie_id", "rating", "rated_at")
    return salted_join(ratings, latest, ["movie_id"], "inner", ["user_id", "rated_at"]).select(
        "user_id", "movie_id", "rating", "rated_at", "original_title", "genres", "budget", "revenue", "release_date"
    )


def build_rating_events(log: DataFrame, meta: DataFrame) -> DataFrame:
    """Keyed JSON rating messages, one per log row whose movie is known.

    ``key`` is ``<movie id>_<user id>``; ``value`` holds the 14 metadata fields
    (NaN written as null) plus ``user_id`` and ``rating`` as text; ``timestamp``
    is the rating time. Decoding ``value`` returns the metadata row, user and
    rating.
    """
    latest = latest_movie_meta(meta)
    ratings = log.select(
        F.col("movie_id").alias("id"), F.col("user_id").alias("_user"), F.col("rating").alias("_rating"), "rated_at"
    )
    joined = salted_join(ratings, latest, ["id"], "inner", ["_user", "rated_at"])
    user_text = F.coalesce(F.col("_user").cast("string"), F.lit(""))
    fields = []
    for f in schemas.META.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "double":
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    rating_text = F.when(F.col("_rating").isNotNull(), F.format_string("%.1f", F.col("_rating")))
    payload = F.struct(*fields, user_text.alias("user_id"), rating_text.alias("rating"))
    return joined.select(
        F.concat(F.col("id").cast("string"), F.lit("_"), user_text).alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
        F.timestamp_seconds("rated_at").alias("timestamp"),
    )


def write_rating_events(events: DataFrame, path: str) -> None:
    """Publish built events as files that the event readers take in: key and
    value as bytes, plus the send time."""
    events.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "timestamp"
    ).write.mode("overwrite").parquet(path)


def publish_rating_events_kafka(events: DataFrame, bootstrap_servers: str, topic: str = "movies") -> None:
    """Publish built events to a Kafka topic (needs the Kafka connector)."""
    events.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


def decode_rating_events(envelope: DataFrame) -> DataFrame:
    """Typed event rows from raw rating messages, one per message.

    Works on a batch or a stream. A message whose value is not a complete JSON
    object keeps its row, with every payload column null.
    """
    parsed = envelope.select("partition", "offset", "timestamp", parse_payload("value").alias("_p"))
    return parsed.select("partition", "offset", "timestamp", *typed_payload_fields(F.col("_p")))


def run_ingest_catalog(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> None:
    """Read catalog CSV files, keep one row per (name, year) and store the
    catalog partitioned by year, replacing earlier output."""
    write_partitioned(ingest_catalog(read_catalog_csv(spark, src)), dst, "year", fmt)


def run_ingest_reviews(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> None:
    """Read review CSV files (left untouched), tag rows with their movie and
    store them partitioned by movie, replacing earlier output."""
    write_partitioned(ingest_reviews(read_review_files(spark, src)), dst, "movie", fmt)


def load_review_texts(files: DataFrame, dst: str, quarantine_path: str) -> None:
    """Store the reviews of CSV files that lie in a table (file_name, content), partitioned by movie.

    Broken records go to ``quarantine_path`` with their file name, so that every
    record is in one of the two. Both replace earlier output.
    """
    rows, broken = split_csv_texts(files, ["username", "rating", "title", "review"])
    broken.write.mode("overwrite").parquet(quarantine_path)
    write_many_folders(ingest_reviews(rows), dst, "movie")


def merge_review_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored reviews after a later delivery has replaced those of the same movie and user.

    Both are ingested reviews. Names compare exactly. Delivery rows without a
    username match nothing and are left out; stored ones stay.
    """
    named = delivery.where(F.col("username").isNotNull())
    replaced = named.select("movie", "username").distinct()
    return stored.join(replaced, ["movie", "username"], "left_anti").select(stored.columns).unionByName(named)


def reviews_of(stored: DataFrame, movies: DataFrame) -> DataFrame:
    """The stored reviews of the given movies (a column ``movie``); folders of other movies are not read.

    The list of movies is broadcast: it is no longer than the list of folders that
    Spark's driver holds for the table. Spark only prunes folders by a list that has
    a condition of its own, so it gets one that every name meets.
    """
    named = movies.select("movie").where(F.col("movie") >= "").distinct()
    return stored.join(F.broadcast(named), "movie", "left_semi").select(stored.columns)


def update_stored_reviews(spark: SparkSession, path: str, delivery: DataFrame, quarantine_path: str) -> None:
    """Merge a delivery into the reviews stored at ``path``, and set its rows without a username aside.

    Only folders of movies that the delivery names are read and replaced. The
    merged rows are stored elsewhere first, so a run that fails can be repeated.
    """
    delivery.where(F.col("username").isNull()).write.mode("overwrite").parquet(quarantine_path)
    named = delivery.where(F.col("username").isNotNull())
    stored = reviews_of(read_stored_reviews(spark, path), named)
    merged = merge_review_delivery(stored, named)
    staged = fresh_dir(spark, "merged_reviews")
    merged.write.parquet(staged)
    write_partitioned(spark.read.schema(merged.schema).parquet(staged), path, "movie", keep_others=True)
