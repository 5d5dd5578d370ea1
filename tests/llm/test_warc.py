import gzip
import hashlib
import os

import pytest
from pyspark.sql.datasource import EqualTo

from cinelytics.llm.warc import WarcReader, read_pages, read_warc, write_pages

BIG = "<p>" + "é\r\n\r\nWARC/1.1 " * 20 + "</p>"
# Pages made up for the tests.
PAGES = [(3, "http://a", BIG), (1, "http://b", BIG), (2, None, None), (5, "http://c d", "tiny"), (6, "x", "tiny"), (7, "y", "z" * 300000), (1, "http://b", BIG), (None, "n", BIG)]


@pytest.fixture
def archive(spark, scratch):
    path = os.path.join(scratch, "archive")
    write_pages(spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, bytes int"), path, "2024-01-31T00:00:00Z")
    return path


def test_round_trip(spark, archive):
    found = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_pages(spark, archive).collect())
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        source = 1 if html == BIG and page != 1 else None
        expected.append((str(page), len(data), hashlib.sha256(data).hexdigest(), "revisit" if source else "response", source))
    assert found == sorted(expected)


def test_predicates_reach_the_reader(spark, archive):
    reader = WarcReader({"path": archive, "payload": "false"})
    length = EqualTo(("payload",), b"")
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), length])) == [length]
    read = [row for part in reader.partitions() for row in reader.read(part)]
    assert {row[0] for row in read} == {"revisit"} and {row[-1] for row in read} == {None}
    seen = read_warc(spark, archive, payload=False).where("record_type = 'revisit' and target_uri like 'http://a%'")
    assert [(r.target_uri, r.payload) for r in seen.collect()] == [("http://a", None)]
    assert read_warc(spark, archive).where("record_type in ('response', 'request')").count() == 6


def test_plain_files_and_no_pages(spark, scratch, archive):
    plain = os.path.join(scratch, "plain")
    os.mkdir(plain)
    packed = [name for name in os.listdir(archive) if name.startswith("part")]
    assert packed and all(name.endswith(".gz") for name in packed)
    for name in packed:
        with gzip.open(os.path.join(archive, name)) as data, open(os.path.join(plain, name.removesuffix(".gz")), "wb") as out:
            out.write(data.read())
    assert read_warc(spark, plain).count() == read_warc(spark, archive).count() == len(PAGES)
    empty = os.path.join(scratch, "empty")
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), empty, "2024-01-31T00:00:00Z")
    assert read_pages(spark, empty).collect() == []
