"""Column expressions shared by the reports: all built-in Spark functions, so
they stay inside whole-stage code generation."""
from cinelytics.functions.payload import decode_payload, parse_object_list, to_bigint, to_double
from cinelytics.functions.text import (
    genre_tokens,
    movie_from_file_name,
    movie_key,
    normalize_movie,
    parse_review_rating,
    release_year,
    runtime_minutes,
    strip_one_line_break,
)

__all__ = [
    "decode_payload",
    "genre_tokens",
    "movie_from_file_name",
    "movie_key",
    "normalize_movie",
    "parse_object_list",
    "parse_review_rating",
    "release_year",
    "runtime_minutes",
    "strip_one_line_break",
    "to_bigint",
    "to_double",
]
