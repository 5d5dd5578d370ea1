"""The text operators applied to whole tables.

Each function takes ``(spark, tables_dir)`` and returns one row per input row or
pair, with digests in place of long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.config import fresh_dir, table
from cinelytics.llm import (
    alignment,
    benchmark_leaks,
    bpe,
    chat,
    licences,
    personal_data,
    prefix_counts,
    quality,
    repeated_lines,
    resampling,
    simhash,
    warc,
)
from cinelytics.llm.text import stored


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    counted = stored(quality.text_counts(docs).select("doc_id", "lang", "counts"), "quality")
    judged = quality.judge(counted, _read(spark, tables_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"counts.{c}").alias(c) for c in counts], "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after its repeated passages are gone: length, digest and lines removed."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = repeated_lines.remove_repeated_lines(docs)
    return cleaned.select(
        "doc_id", "lines_removed", F.length("text").alias("chars_left"), F.sha2("text", 256).alias("text_sha256")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark items that they contain."""
    docs = _read(spark, tables_dir, "documents")
    return benchmark_leaks.benchmark_leaks(docs, _read(spark, tables_dir, "benchmark")).drop("text_hash")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens per document, with digests of the ids and of the decoded text."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, bpe.tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversations that are no snapshot of longer ones, rendered."""
    return chat.render_conversations(_read(spark, tables_dir, "conversations"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and how much of it fits into 1,024 tokens."""
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = prefix_counts.with_prefix_counts(docs, bpe.tokenizer_file("byte_bpe_50k.json"))
    tokens = prefix_counts.tokens_in_all()
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > 1024).alias("over_limit"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, by sentence."""
    return licences.licence_notices(_read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the web archive that it was written to."""
    path = fresh_dir(spark, "warc")
    warc.write_pages(_read(spark, tables_dir, "pages"), path, "2024-01-01T00:00:00Z")
    return warc.read_pages(spark, path)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data by kind, and all spans that sanitising would change."""
    found = personal_data.disclosures(_read(spark, tables_dir, "documents"))
    base = F.concat(*[f"found.{kind}" for kind in personal_data.PATTERNS])
    return found.select(
        "doc_id",
        *[F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS],
        F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
        personal_data.spans_text(F.concat(base, "terms")).alias("spans"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    links, _ = alignment.tokenizer_links(
        _read(spark, tables_dir, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"), bpe.tokenizer_file("piece_bpe_32k.model")
    )
    return links


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by how much it reads like the benchmark, and the ranks of the quarter drawn."""
    scored = resampling.score_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    return resampling.rank_highest(scored).drop("n_words")
