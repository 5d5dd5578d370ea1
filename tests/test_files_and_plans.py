"""Reading raw files, storing ingested tables, and the shape of the plans."""

import os

from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.functions.payload import decode_payload
from cinelytics.plans import catalog_reports as cat
from cinelytics.plans import ingest
from cinelytics.plans import review_reports as rev
from cinelytics.sinks.batch import write_partitioned
from cinelytics.sources.tables import (
    read_catalog_csv,
    read_rating_log_csv,
    read_review_files,
    read_stored_catalog,
    read_stored_reviews,
)

from .conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dirty_review_file_round_trip(spark, scratch):
    folder = os.path.join(scratch, "reviews")
    os.makedirs(folder)
    # A made-up review file: an extra column, a record split inside a quoted
    # field, doubled quotes, and characters that file systems encode.
    with open(os.path.join(folder, "A+B# é 100% 2001.csv"), "w", encoding="utf-8") as f:
        f.write('"username","rating","title","review"\n"u1","8","hi\n","say ""x"", ok"\n')
    raw = read_review_files(spark, folder)
    out = ingest.ingest_reviews(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["username"], r["rating"], r["title"], r["review"], r["movie"]) == (
        "u1",
        8,
        "hi",
        'say "x", ok',
        "A+B- é 100% 2001",
    )
    stored = os.path.join(scratch, "stored")
    write_partitioned(ingest.ingest_reviews(raw), stored, "movie")
    back = read_stored_reviews(spark, stored).collect()
    assert [tuple(x) for x in back] == [tuple(r)]


def test_catalog_csv_ingest_and_year_pruning(spark, scratch):
    src = os.path.join(scratch, "catalog")
    os.makedirs(src)
    with open(os.path.join(src, "part1.csv"), "w") as f:
        f.write("name,year,run_length,genres,rating,num_raters\n")
        f.write('"Alpha: One",2010,2h 5min,"Action; Sci-Fi;",8.0,100\n')
        f.write('"Alpha: One",2010,2h 5min,"Action; Sci-Fi;",7.9,90\n')
        f.write("Beta,2009,45min,Drama;,N/A,5\n")
    dst = os.path.join(scratch, "stored")
    ingest.run_ingest_catalog(spark, src, dst)
    stored = read_stored_catalog(spark, dst)
    assert stored.count() == 2
    assert stored.where("name = 'Beta'").first()["rating"] is None
    year = cat.movies_in_year(stored, 2010)
    assert [r["rating"] for r in year.collect()] == [8.0]
    plan = _plan(year)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_rating_log_csv_reads_headerless_with_declared_types(spark, scratch):
    path = os.path.join(scratch, "log.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,7,4.5,1420000000\n2,x,3.0,1420000001\n")
    rows = read_rating_log_csv(spark, path).collect()
    assert len(rows) == 3
    assert rows[1]["movie_id"] == 7 and rows[2]["movie_id"] is None
    good, quarantine = ingest.split_rating_log(read_rating_log_csv(spark, path))
    assert good.count() + quarantine.count() == 3


def test_reports_on_stored_reviews_do_not_read_review_text(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    stored = os.path.join(scratch, "reviews")
    write_partitioned(jobs.ingest_reviews(spark, tables), stored, "movie")
    reviews = read_stored_reviews(spark, stored)
    catalog = jobs.ingest_catalog(spark, tables)
    for df in (rev.review_vs_catalog_rating(reviews, catalog), rev.genre_review_stats(reviews, catalog)):
        plan = _plan(df)
        assert "ReadSchema: struct<rating:int>" in plan
        assert "review:string" not in plan


def test_no_python_in_report_plans(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for name in ("genre_avg_runtime", "runtime_extremes", "review_vs_catalog_rating", "genre_review_stats",
                 "ingest_reviews", "decode_rating_events", "review_term_frequencies", "late_event_audit"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_built_events_decode_to_their_inputs(spark):
    tables = os.path.join(data_root(), "sf0.01")
    log = spark.read.parquet(f"{tables}/rating_log.parquet")
    meta = spark.read.parquet(f"{tables}/movie_meta.parquet")
    built = ingest.build_rating_events(log, meta)
    known = log.join(ingest.latest_movie_meta(meta).select(F.col("id").alias("movie_id")), "movie_id")
    assert built.count() == known.count()
    decoded = built.select(*decode_payload(F.col("value"))).where(F.col("id") == 7)
    latest = ingest.latest_movie_meta(meta).where("id = 7").first()
    row = decoded.first()
    for c in ("id", "imdb_id", "budget", "genres", "original_title", "release_date", "vote_count"):
        assert row[c] == latest[c], c
    for c in ("popularity", "revenue", "runtime", "vote_average"):
        a, b = row[c], latest[c]
        assert (a is None and (b is None or b != b)) or a == b, c
    pairs = built.select(
        F.split("key", "_")[1].alias("u"), F.get_json_object("value", "$.user_id").alias("v"),
        F.get_json_object("value", "$.rating").alias("r"),
    )
    assert pairs.where("u <> v").count() == 0
    assert pairs.where("r IS NOT NULL AND NOT r RLIKE '^[0-9]+\\\\.[0-9]$'").count() == 0


def test_catalog_csv_reader_declares_types(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as f:
        f.write("name,year,run_length,genres,rating,num_raters\nX,abc,1h,A;,7.5,3\n")
    r = read_catalog_csv(spark, path).first()
    assert r["year"] is None and r["rating"] == 7.5


def test_catalog_csv_reader_can_infer_or_take_a_wider_schema(spark, scratch):
    from cinelytics.schemas import CATALOG
    from pyspark.sql.types import StringType, StructField, StructType

    path = os.path.join(scratch, "wide.csv")
    with open(path, "w") as f:
        f.write("name,year,run_length,genres,rating,num_raters,studio\nX,2001,1h,A;,7.5,3,Acme\n")
    inferred = read_catalog_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["year"] == "int" and "studio" in inferred.columns
    wide = StructType(CATALOG.fields + [StructField("studio", StringType(), True)])
    stored = ingest.ingest_catalog(read_catalog_csv(spark, path, schema=wide))
    assert stored.first()["studio"] == "Acme"


def test_stored_tables_keep_further_columns(spark, scratch):
    rows = [("A", 2001, "1h", "Drama;", 7.0, 5, "extra"), ("B", 2002, None, None, None, None, None)]
    catalog = spark.createDataFrame(rows, "name string, year int, run_length string, genres string, rating double, num_raters long, note string")
    write_partitioned(catalog, f"{scratch}/catalog", "year")
    stored = read_stored_catalog(spark, f"{scratch}/catalog")
    assert sorted(map(tuple, stored.select(catalog.columns).collect())) == sorted(rows) and stored.columns[-1] == "year"
    write_partitioned(catalog.where("false"), f"{scratch}/none", "year")
    assert read_stored_catalog(spark, f"{scratch}/none").count() == 0


def test_ingest_queries_return_what_they_stored(spark):
    tables = os.path.join(data_root(), "odd")
    for query, partition in ((jobs.ingest_catalog, "year="), (jobs.ingest_reviews, "movie=")):
        files = query(spark, tables).inputFiles()
        assert files and all(partition in f for f in files)
