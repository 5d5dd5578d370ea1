"""Ranked search over reviews.

An index is built once and answers any number of searches. Its posting table has one
row per review and word. Rows are dealt to files by word and review together, so the
reviews of a very common word are spread over all of them; every file is sorted by
word, so a search reads only the row groups that hold its words.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.text import letter_words

# How soon further occurrences of a word stop to count, and how much long reviews are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75

RESULT = "rank int, movie string, username string, review string, score double"


def index_reviews(reviews: DataFrame, path: str) -> None:
    """Store the search index of ingested reviews in the new folder ``path``; repeated reviews are reviews of their own."""
    spark = reviews.sparkSession
    length = F.when(F.col("review").isNotNull(), F.size(letter_words("review"))).otherwise(0)
    numbered = reviews.select(F.monotonically_increasing_id().alias("id"), "movie", "username", "review", length.alias("length"))
    numbered.write.parquet(f"{path}/reviews")
    words = spark.read.parquet(f"{path}/reviews").select("id", "length", F.explode(letter_words("review")).alias("word"))
    postings = words.groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("hits"))
    postings.sortWithinPartitions("word", "id").write.parquet(f"{path}/postings")


def search_reviews(spark: SparkSession, path: str, words: str = "gripping soundtrack", k: int = 10) -> DataFrame:
    """The ``k`` indexed reviews that answer ``words`` best, by their BM25 score.

    A review needs one of the words at least; case and repeats in ``words`` do not
    matter. Equal scores, rounded to six decimals, go by movie, user and text.
    """
    asked = sorted(set(spark.range(1).select(letter_words(F.lit(words))).first()[0]))
    reviews = spark.read.parquet(f"{path}/reviews")
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(asked))
    holding = {r.word: r.reviews for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("reviews")).collect()}  # a row per asked word
    if not holding:
        return spark.createDataFrame([], RESULT)
    total, mean_length = reviews.where("length > 0").agg(F.count(F.lit(1)), F.avg("length")).first()

    damped = F.col("hits") / (F.col("hits") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length))
    parts = []
    for word, n in sorted(holding.items()):  # added in a fixed order, so that equal reviews get equal scores
        rarity = F.log(F.lit(1 + (total - n + 0.5) / (n + 0.5)))
        parts.append(F.coalesce(F.max(F.when(F.col("word") == word, rarity * damped)), F.lit(0.0)))
    scored = found.groupBy("id").agg(F.round(sum(parts[1:], parts[0]), 6).alias("score"))

    last = scored.orderBy(F.desc("score")).limit(k).agg(F.min("score")).scalar()
    order = [F.desc("score"), "movie", "username", "review"]
    best = scored.where(F.col("score") >= last).join(reviews, "id").orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "movie", "username", "review", "score")
