"""Text parsing of catalog and review fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000 to U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column | str) -> Column:
    """Remove white space (any Unicode White_Space character) from both ends.

    Uses Spark's character-set trim rather than a regular expression, which is
    several times faster on long texts.
    """
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def title_form(title: Column | str) -> Column:
    """A title for comparing: lower case, one space for every run of Unicode white space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(_col(title)), f"[{WHITE_SPACE}]+", " "))


def letter_words(text: Column | str) -> Column:
    """The maximal runs of Unicode letters of a text, in order and lower-cased; null for null."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+)"), 1), lambda word: F.lower(word))


def genre_tokens(genres: Column | str) -> Column:
    """Array of genre tokens of a ``;``-separated genre list.

    Every white-space character is removed first, so ``Film Noir`` becomes
    ``FilmNoir``; empty pieces are dropped and repeats are kept. A null list
    gives null, which ``explode`` turns into no rows.
    """
    squeezed = F.regexp_replace(_col(genres), r"\s", "")
    return F.filter(F.split(squeezed, ";"), lambda t: t != F.lit(""))


def _first_number_before(text: Column, unit: str) -> Column:
    digits = F.regexp_extract(text, f"([0-9]+){unit}", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0)).cast("bigint")


def runtime_minutes(run_length: Column | str) -> Column:
    """Minutes of a runtime text such as ``2h 5min``.

    60 times the first run of digits directly before ``h`` plus the first run of
    digits directly before ``min``; a missing part counts 0, so ``95 min`` and
    ``N/A`` give 0. A null text gives null, as does a sum beyond an int.
    """
    text = _col(run_length)
    minutes = _first_number_before(text, "h") * 60 + _first_number_before(text, "min")
    return F.when(text.isNotNull(), minutes).try_cast("int")


def normalize_movie(text: Column | str) -> Column:
    """Replace every ``:`` and ``#`` by ``-``.

    File systems of the review source could not hold ``:``, so file names carry
    ``#`` where the title has ``:``; mapping both to ``-`` gives one key.
    """
    return F.translate(_col(text), ":#", "--")


def movie_key(name: Column | str, year: Column | str) -> Column:
    """Text key joining catalog rows to review files: ``<name> <year>``.

    Null when either part is null (``concat``, not ``concat_ws``).
    """
    return F.concat(normalize_movie(name), F.lit(" "), _col(year).cast("string"))


def movie_from_file_name(file_name: Column | str) -> Column:
    """Movie key of a review file: one trailing ``.csv`` removed, then
    :func:`normalize_movie`. ``\\z`` anchors at the very end of the text."""
    return normalize_movie(F.regexp_replace(_col(file_name), r"\.csv\z", ""))


def strip_one_line_break(text: Column | str) -> Column:
    """Remove one trailing ``\\n`` or ``\\r\\n`` left by a split CSV record."""
    return F.regexp_replace(_col(text), r"\r?\n\z", "")


def parse_review_rating(rating: Column | str) -> Column:
    """Integer review score from its text, else null.

    Surrounding white space is removed; the rest must be ASCII digits that fit an
    int (leading zeros allowed). ``n/a``, ``7.5``, ``10/10`` and empty give null.
    """
    trimmed = strip_white_space(rating)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int"))


def release_year(release_date: Column | str) -> Column:
    """Year of a ``YYYY-MM-DD`` release date, else null."""
    text = _col(release_date)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substring(text, 1, 4).cast("int"))
