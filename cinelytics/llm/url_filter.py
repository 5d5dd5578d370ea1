"""Judges web addresses by a few rules and a long list of blocked addresses.

The list may hold billions of addresses, and nearly no page is on it. A blocked
Bloom filter, small enough for every task, keeps the pages that are not from being
shuffled. Whatever passes is joined to the list itself, which removes the false
positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bloom import bloom_blocks, with_possible
from cinelytics.llm.text import stored
from cinelytics.operators.joins import salted_join

#: Query parameters that say where a reader came from, not what the page shows.
TRACKING = r"^(?i:utm_[^=]*|gclid|fbclid|ref)(?:=|$)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of one page; null without a host.

    Scheme, user, usual ports, a leading ``www.``, fragment, tracking parameters,
    repeated and closing slashes do not count, nor does the order of parameters.
    """
    host = F.regexp_replace(host_of(url), r"^.*@|\.?(?::(?:80|443))?$", "")
    path = F.regexp_replace(F.regexp_replace(path_of(url), "/{2,}", "/"), "/$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    address = F.concat(F.regexp_replace(host, r"^www\.", ""), path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(host != "", address)


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of rule and verdict; null if none does.

    A rule ``(host, path, verdict)`` fits its host and all subdomains, for paths
    that start with its own. It becomes part of the expression, so this is for
    tens of rules; single addresses belong in the list. Of two rules of one
    length, that with the longer host comes first.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """``(page_id, host, path, rule, listed, verdict)`` of every row of ``pages`` (page_id, url).

    The longest fitting rule decides (see :func:`best_rule`). Without one, a page
    is blocked if an address of ``listed`` (url) has the same canonical form, and
    allowed otherwise. ``listed`` is null where a rule decides. Addresses that are
    null or have no ``://`` have an empty host and path and are allowed. Rows
    that repeat are judged each.
    """
    known = stored(listed.select(canonical(F.col("url")).alias("address")).where("address is not null").distinct(), "listed_urls")
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("address")
    ).withColumn("found", best_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("address", F.when(F.col("found").isNull(), F.col("address")))
    seen = stored(with_possible(judged, "address", bloom_blocks(known, "address")), "judged_urls")

    # A page met very often is one address here, and its rows are dealt to several tasks below.
    hits = seen.where("possible")
    confirmed = hits.select("address").distinct().join(known, "address", "left_semi").withColumn("listed", F.lit(True))
    checked = salted_join(hits, confirmed, ["address"], "left", ["page_id", "host", "path"])
    everything = checked.unionByName(seen.where("not possible").withColumn("listed", F.lit(None).cast("boolean")))
    on_list = F.coalesce("listed", F.lit(False))
    return everything.select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.when(F.col("found").isNull(), on_list).alias("listed"),
        F.coalesce("found.verdict", F.when(on_list, "block").otherwise("allow")).alias("verdict"),
    )


def allowed_pages(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """The rows of ``pages`` whose address is not blocked. A page_id stands for one address."""
    blocked = judge_urls(pages.select("page_id", "url"), listed, rules).where("verdict = 'block'").select("page_id").distinct()
    return pages.join(blocked, "page_id", "left_anti").select(pages.columns)
