import random

from pyspark.sql import functions as F

from cinelytics.llm.bloom import bloom_blocks, with_possible
from cinelytics.llm.url_filter import allowed_pages, canonical, judge_urls

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("#")[0].split("?")[0]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_canonical_forms(spark):
    same = [
        "http://www.Example.org/a/b/?b=2&a=1#top",
        "https://example.org:443/a//b?a=1&b=2",
        "https://me@example.org/a/b?utm_source=x&a=1&ref=y&b=2&",
    ]
    other = ["http://example.org/a/b", "http://example.org/A/b?a=1&b=2", "no address", None, "http:///a", "http://example.org/a/b?a=1&b=2&page=3"]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string").select(canonical(F.col("url")).alias("c")).collect()
    forms = [r.c for r in rows]
    assert set(forms[:3]) == {"example.org/a/b?a=1&b=2"}
    assert forms[3:] == ["example.org/a/b", "example.org/A/b?a=1&b=2", None, None, None, "example.org/a/b?a=1&b=2&page=3"]


def test_verdicts_equal_plain_ones(spark):
    rng = random.Random(1)
    hosts = ["example.com", "www.Example.com", "m.example.com", "notexample.com", "com", "a.net", "net", "b.org", "www.b.org", "é.org"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/es/2/", "/fr/3.html", "/de/4", "/EN/5", "?x=1", "#y", "/de/4/?page=2#z", "//en/"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(500)]
    urls += [None, "", "b.org/de/4", "mailto:x", "a://b://c/d", "x y://b.org/de/4", "\nhttp://b.org/\n/e"] + ["https://b.org/de/4"] * 400
    listed = ["http://b.org/de/4", "https://www.b.org/de/4/", "http://a.net/de/4?page=2", "http://example.com/de/4", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as block", "'x' as listed", "2 as address")
    frame = spark.createDataFrame([(u,) for u in listed], "url string")
    got = {r.page_id: r for r in judge_urls(pages, frame, RULES).collect()}
    forms = {r.page_id: r.c for r in pages.select("page_id", canonical(F.col("url")).alias("c")).collect()}
    known = {r.c for r in frame.select(canonical(F.col("url")).alias("c")).collect()} - {None}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        verdict = rule[2] if rule else "block" if forms[i] in known else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule and rule[0] + rule[1], verdict), url
    kept = allowed_pages(pages, frame, RULES)
    assert kept.columns == pages.columns
    assert {r.page_id for r in kept.collect()} == {i for i, r in got.items() if r.verdict == "allow"}


def test_filter_passes_all_its_keys_and_few_others(spark):
    keys = spark.range(3000).selectExpr("concat('h', id) as key")
    others = spark.range(3000, 23000).selectExpr("concat('h', id) as key").union(spark.sql("select cast(null as string)"))
    full, small = bloom_blocks(keys, "key"), bloom_blocks(keys, "key", most_blocks=4)
    assert full[1] == 128 and small[1] == 4 and small[0].count() == 4
    assert with_possible(keys, "key", full).where("possible").count() == with_possible(keys, "key", small).where("possible").count() == 3000
    assert with_possible(others, "key", full).where("possible").count() < 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    one = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert judge_urls(none, none).count() == 0
    assert [r.verdict for r in judge_urls(one, none, RULES).collect()] == ["allow"]
