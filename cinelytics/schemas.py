"""Declared schemas of the raw inputs and of the ingested tables.

Reading with a declared schema avoids an inference pass over the data and keeps
column types stable when a file happens to hold odd values.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Catalog rows as they arrive in headered CSV files and as stored after ingest.
CATALOG = _struct(
    ("name", StringType()),
    ("year", IntegerType()),
    ("run_length", StringType()),
    ("genres", StringType()),
    ("rating", DoubleType()),
    ("num_raters", LongType()),
)

# One row of a per-movie review file; ``file_name`` is the file's base name.
RAW_REVIEWS = _struct(
    ("file_name", StringType()),
    ("username", StringType()),
    ("rating", StringType()),
    ("title", StringType()),
    ("review", StringType()),
)

# Columns of a review CSV file itself (the file name comes from the file).
REVIEW_FILE = _struct(
    ("username", StringType()),
    ("rating", StringType()),
    ("title", StringType()),
    ("review", StringType()),
)

# Reviews after ingest: typed rating and the movie key taken from the file name.
REVIEWS = _struct(
    ("username", StringType()),
    ("rating", IntegerType()),
    ("title", StringType()),
    ("review", StringType()),
    ("movie", StringType()),
)

# The second movie table, keyed by integer id.
META = _struct(
    ("id", LongType()),
    ("imdb_id", StringType()),
    ("budget", LongType()),
    ("genres", StringType()),
    ("original_language", StringType()),
    ("original_title", StringType()),
    ("popularity", DoubleType()),
    ("poster_path", StringType()),
    ("production_companies", StringType()),
    ("release_date", StringType()),
    ("revenue", DoubleType()),
    ("runtime", DoubleType()),
    ("vote_average", DoubleType()),
    ("vote_count", LongType()),
)

META_COLUMNS = [f.name for f in META.fields]

# The headerless ratings log: user, movie id, rating, seconds since the epoch.
RATING_LOG = _struct(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", LongType()),
)

# The message envelope of the rating topic (the Kafka source's own columns).
EVENT_ENVELOPE = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# The payload of a rating message, read with every field as text; numbers are
# converted afterwards so that a number sent as text, a float or NaN never makes
# a whole row unreadable.
EVENT_PAYLOAD_TEXT = _struct(*[(name, StringType()) for name in META_COLUMNS + ["user_id", "rating"]])

# Typed columns of a decoded rating event, in output order.
DECODED_EVENT = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
    + list(META.fields)
    + [StructField("user_id", StringType(), True), StructField("rating", DoubleType(), True)]
)
