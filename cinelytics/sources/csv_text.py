"""CSV files whose whole text lies in one column, as they arrive from an upload or a message.

Records are cut by patterns that take every character once, so the time grows with
the text only. Quotes are followed across line breaks: a break before a closing quote
belongs to the field. Built-in expressions do all of it, in the tasks that hold the
files; the records of one large file are spread over all tasks when they are stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A quoted stretch; the last one of a file may lack its closing quote.
_QUOTED = r'"[^"]*+(?:"|\z)'
RECORD = rf'(?:[^"\r\n]++|\r(?!\n)|{_QUOTED})++'
FIELD = rf',((?:[^",]++|{_QUOTED})*+)'


def _records(content: str) -> Column:
    """The records of a file, without blank lines and a leading byte-order mark."""
    return F.regexp_extract_all(F.regexp_replace(content, "^﻿", ""), F.lit(RECORD), 0)


def _fields(record: Column) -> Column:
    """The fields of a record, without their quotes; empty fields are null."""

    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(F.startswith(field, F.lit('"')), inner).otherwise(field), F.lit(""))

    # With a comma before each field, an empty first one is found like the others.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), plain)


def split_csv_texts(files: DataFrame, columns: list[str], content: str = "content") -> tuple[DataFrame, DataFrame]:
    """The records of CSV texts as rows, and those that are broken.

    ``files`` has ``file_name`` and the text of a file per row. The first record
    of a file names its columns, in any order; the result has ``file_name`` and
    ``columns``, null where a file lacks one. Records with another number of
    fields than the header, and a last record whose quote never closes, come in
    the second table as ``(file_name, record, reason)``. Every record after a
    header is in exactly one of the two. Null and empty texts have none.
    """
    listed = files.select("file_name", _records(content).alias("records")).where(F.size("records") > 1)
    headed = listed.select("file_name", _fields(F.get("records", F.lit(0))).alias("header"), F.slice("records", 2, F.size("records") - 1).alias("records"))
    split = headed.select("file_name", "header", F.explode("records").alias("record"))
    split = split.withColumn("fields", _fields(F.col("record")))
    open_quote = F.regexp_count("record", F.lit('"')) % 2 == 1
    wrong_size = F.size("fields") != F.size("header")
    judged = split.withColumn("reason", F.when(open_quote, "quote never closed").when(wrong_size, "wrong number of fields"))

    def named(column: str) -> Column:
        return F.get("fields", (F.array_position("header", F.lit(column)) - 1).cast("int")).alias(column)

    good = judged.where("reason is null").select("file_name", *map(named, columns))
    return good, judged.where("reason is not null").select("file_name", "record", "reason")
