"""Licence notices in documents, found by their word pairs.

Licence texts are broken into lines anywhere and stand between other text. So a
template is compared with stretches of words of about its own length, by the Dice
coefficient over word bigrams: twice the shared ones over the sum of both.
A document that is too short for a template, or that has none of its telling
bigrams, cannot reach the limit, which rules out nearly all of them at once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.llm.licence_texts import TEMPLATES
from cinelytics.llm.text import join_lookup, let, stored


def templates(spark: SparkSession) -> DataFrame:
    """The templates ``(licence, text)`` that :func:`licence_notices` uses by default."""
    return spark.createDataFrame(TEMPLATES, "licence string, text string")


def _bigrams(text: str) -> Column:
    """Hashes of all word bigrams in order; letters and digits make words, case does not matter."""
    plain = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return let(
        plain,
        lambda w: F.when(
            F.size(w) > 1, F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _template_bigrams(known: DataFrame, limit: float) -> DataFrame:
    """``(licence, template, size, place, pair, telling)``, a row per distinct bigram of a template.

    A stretch of the same size reaches the limit only with ``limit / (2 - limit)``
    of the bigrams, so it has at least one of any larger rest. The rest taken here
    are the longest, which few other texts contain.
    """
    listed = known.select("licence", _bigrams("text").alias("pairs"), F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ").alias("words"))
    listed = listed.select("licence", F.xxhash64("pairs").alias("template"), F.size(F.array_distinct("pairs")).alias("size"), "words", F.posexplode("pairs").alias("place", "pair"))
    letters = F.length(F.get("words", F.col("place"))) + F.length(F.get("words", F.col("place") + 1))
    rows = listed.groupBy("licence", "template", "size", "pair").agg(F.min("place").alias("place"), F.max(letters).alias("letters"))
    by_length = Window.partitionBy("licence", "template").orderBy(F.desc("letters"), "pair")
    needed = F.ceil(F.lit(limit / (2 - limit)) * F.col("size") - 1e-9)
    return rows.withColumn("telling", F.row_number().over(by_length) <= F.col("size") - needed + 1).drop("letters")


def licence_notices(docs: DataFrame, known: DataFrame | None = None, limit: float = 0.8) -> DataFrame:
    """``(doc_id, start_word, end_word, licence, dice)`` of every stretch of a document that is like a licence text.

    Words are counted from 0, the end is exclusive. ``known`` has a licence and a
    text per row, some thousands at most; texts of one word match nothing, as do
    null documents. Of stretches that overlap, the one with most evidence stays:
    shared bigrams times Dice, then the first licence by name. A stretch counts as
    long as its template at least, so part of a notice is no notice. Inserted words
    are allowed as far as the limit bears. Rows equal in id and text count once.
    """
    table = stored(_template_bigrams(known if known is not None else templates(docs.sparkSession), limit), "licence_bigrams")
    telling = F.array(*[F.lit(r.pair) for r in table.where("telling").select("pair").distinct().collect()]).cast("array<bigint>")
    document = ["doc_id", "text_hash"]
    paired = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _bigrams("text").alias("pairs"))
    paired = paired.where(F.arrays_overlap("pairs", telling)).select(*document, F.size("pairs").alias("n_pairs"), F.posexplode("pairs").alias("at", "pair"))
    hits = join_lookup(paired, table.drop("telling"), ["pair"], [*document, "at"], "inner").where(F.col("n_pairs") >= limit / (2 - limit) * F.col("size"))

    # Bigrams of one notice lie near one diagonal. Bands overlap by half, so no notice is cut by their edges.
    half = F.ceil(F.col("size") * (1 - limit) + 1)
    band = F.floor((F.col("at") - F.col("place")) / half)
    shared = F.count_distinct("pair")
    found = (
        hits.withColumn("band", F.explode(F.array(band, band + 1)))
        .groupBy(*document, "licence", "template", "size", "band")
        .agg(shared.alias("shared"), F.min("at").alias("start_word"), (F.max("at") + 2).alias("end_word"))
        .withColumn("dice", 2 * F.col("shared") / (F.col("size") + F.greatest(F.col("size"), F.col("end_word") - F.col("start_word") - 1)))
        .where(F.col("dice") >= limit)
    )
    in_order = Window.partitionBy(*document).orderBy("start_word", "end_word")
    before = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("begins", F.when(F.col("start_word") < before, 0).otherwise(1)).withColumn("stretch", F.sum("begins").over(in_order))
    best = F.struct(F.round(-F.col("shared") * F.col("dice"), 6).alias("evidence"), "licence", "start_word", "end_word", "dice")
    return apart.groupBy(*document, "stretch").agg(F.min(best).alias("best")).select("doc_id", "best.start_word", "best.end_word", "best.licence", "best.dice")
