"""Review files held as text. All files are made up for the tests, broken ones included."""

import csv
import io
import os
import random

from cinelytics import jobs
from cinelytics.plans.ingest import load_review_texts
from cinelytics.sources.csv_text import split_csv_texts
from cinelytics.sources.tables import read_stored_reviews

from tests.conftest import data_root

COLUMNS = ["username", "rating", "title", "review"]


def plain_rows(text):
    """The same rows by Python's CSV reader: those with as many fields as the header, and the number of others."""
    records = [r for r in csv.reader(io.StringIO((text or "").removeprefix("﻿"), newline="")) if r]
    if not records:
        return [], 0
    header, rest = records[0], records[1:]
    whole = rest[:-1] if text.count('"') % 2 else rest  # the reader closes the last quote by itself
    good = [dict(zip(header, r)) for r in whole if len(r) == len(header)]
    return [tuple(r.get(c) or None for c in COLUMNS) for r in good], len(rest) - len(good)


def test_rows_equal_those_of_a_csv_reader(spark):
    rng = random.Random(3)
    values = ["", "plain", 'a "quoted" word', "two\nlines", "with, comma", "end\r\n", '"', "é ☂", " spaced ", "7", '""', "\n"]
    texts = [None, "", "﻿", "username,rating", "\n\nusername,rating\n\nann,3\n\n", "rating,x\n,\n,,\n"]
    for _ in range(60):
        out = io.StringIO()
        end = rng.choice(["\n", "\r\n"])
        header = rng.sample(COLUMNS + ["helpful"], rng.randrange(2, 6))
        writer = csv.writer(out, lineterminator=end, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        writer.writerow(header)
        for _ in range(rng.randrange(8)):
            writer.writerow(rng.choices(values, k=len(header) + rng.choice([0, 0, 0, 1, -1])) or ["x"])
        texts.append(rng.choice(["", "﻿"]) + out.getvalue())
    files = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "file_name string, content string")
    good, broken = split_csv_texts(files, COLUMNS)
    got, apart = {}, {}
    for r in good.collect():
        got.setdefault(r.file_name, []).append(tuple(r)[1:])
    for r in broken.collect():
        apart[r.file_name] = apart.get(r.file_name, 0) + 1
    for i, text in enumerate(texts):
        rows, others = plain_rows(text)
        assert sorted(got.get(f"f{i}", []), key=repr) == sorted(rows, key=repr), repr(text)
        assert apart.get(f"f{i}", 0) == others, repr(text)


def test_open_quotes_and_long_fields(spark):
    long = 'word ""x"" ' * 20_000
    text = f'username,review\nann,"{long}"\nbob,"fine"\ncat,"never\nclosed,\ndan,"'.removesuffix('"') + "x"
    good, broken = split_csv_texts(spark.createDataFrame([("f", text)], "file_name string, content string"), ["username", "review"])
    assert {r.username: r.review for r in good.collect()} == {"ann": long.replace('""', '"'), "bob": "fine"}
    assert [(r.record, r.reason) for r in broken.collect()] == [('cat,"never\nclosed,\ndan,x', "quote never closed")]


def test_stored_reviews_and_quarantine_hold_every_record(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    files = spark.read.parquet(f"{tables}/review_files.parquet")
    load_review_texts(files, f"{scratch}/reviews", f"{scratch}/apart")
    stored = read_stored_reviews(spark, f"{scratch}/reviews")
    expected = [plain_rows(r.content) for r in files.collect()]
    assert stored.count() == sum(len(rows) for rows, _ in expected)
    assert spark.read.parquet(f"{scratch}/apart").count() == sum(others for _, others in expected)
    assert jobs.load_review_files(spark, tables).columns == ["username", "rating", "title", "review", "movie"]
