"""Tables with one folder per text value: same layout as Spark's own writer, in little time."""

import os

from cinelytics import jobs
from cinelytics.config import table
from cinelytics.sinks.batch import write_many_folders, write_partitioned
from cinelytics.sources.tables import read_stored_reviews

COLUMNS = "username string, rating int, title string, review string, movie string"
NAMES = ["B 2002", "50% off", "a+b", "x=y", "who?", "{a} [b]^", "tab\tline\n", "Amélie 2001", "映画", "'q'\"", "back\\slash", "7", "~.-_", "", None]


def test_folders_and_rows_equal_those_of_sparks_writer(spark, scratch):
    rows = [(f"u{i}", i, None, "text " * (i % 5), name) for i, name in enumerate(NAMES * 3)]
    rows += [(f"v{i}", i % 10, "t", "many reviews of one movie", "B 2002") for i in range(3000)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(4)
    one, other = f"{scratch}/one", f"{scratch}/other"
    write_partitioned(df, one, "movie")
    write_many_folders(df.limit(2), other, "movie")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows make one task
    spark.conf.set(merging, "false")
    try:
        write_many_folders(df, f"file:{other}", "movie")  # replaces the earlier table
    finally:
        spark.conf.unset(merging)

    def visible(folder):
        return sorted(f for f in os.listdir(folder) if not f.startswith("."))

    def stored(path):
        return sorted(map(repr, read_stored_reviews(spark, path).collect()))

    assert visible(one) == visible(other)
    assert len(visible(f"{other}/movie=B 2002")) > 1  # a movie with many reviews is split
    assert stored(one) == stored(other)


def test_storing_file_reviews_starts_no_program_per_movie(spark, scratch):
    """Spark's writer leaves a checksum file, set up by a program of its own, beside every file."""
    files = [(f"m{i}.csv", "username,rating,title,review\nann,7,t,fine\n") for i in range(40)]
    spark.createDataFrame(files, "file_name string, content string").write.parquet(table(scratch, "review_files"))
    stored = jobs.load_review_files(spark, scratch)
    folders = {os.path.dirname(f.removeprefix("file://")) for f in stored.inputFiles()}
    assert len(folders) == stored.count() == 40
    assert not [f for folder in folders for f in os.listdir(folder) if f.endswith(".crc")]
