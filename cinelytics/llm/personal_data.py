"""Personal data in texts, and the words that give it away.

Patterns find addresses and numbers. Masking these is not enough when a word in the
same text nearly always goes with the same person. How much a word reveals is
measured on the corpus: the pointwise mutual information of word and value, as a
share of the value's own information content. At 1 the word occurs only where
the value does, and reading it is as good as reading the value. Few texts are weak
evidence, so the estimate leans towards what chance alone would give. A word and a
value that meet in a single text may do so by chance, as every rare word stands
somewhere; they count only if the word is also part of an e-mail address there.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bloom import bloom_blocks, with_possible
from cinelytics.llm.text import join_lookup, let, stored

# Runs are taken whole (++) and start where no run is under way, which finds the
# same matches as plain greedy patterns in time proportional to the text.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts that lack this have no valid match, which spares most of them the search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"(?:[0-9][\x20-]?){13}[0-9]", "phone": r"\+[0-9]"}
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
#: Words that may give a person away: three letters or more between white space or punctuation.
WORD = r"(?<![\p{L}\p{N}@.])\p{L}{3,}+(?![\p{N}@])"
#: Texts with a word that count as if the value stood in them by chance alone.
PRIOR = 0.5
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * (1 + i % 2)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, r"[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?(?:\.0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """All matches with their places.

    The places follow from the lengths of the matches and of the texts between
    them, so the text is not searched again for each.
    """
    empty = F.array().cast(SPAN)

    def placed(found: Column, gaps: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def add(state: Column, i: Column) -> Column:
            value = F.get(found, i)
            begin = state["at"] + F.length(F.get(gaps, i))
            end = begin + F.length(value)
            span = F.struct(
                begin.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                value.alias("value"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda s: s["spans"])

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda found: F.when(
            F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))
        ).otherwise(empty),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: per kind the spans of e-mail and IP addresses, card and phone numbers.

    Matches of one kind are leftmost and do not overlap; those of two kinds may.
    Addresses with a part over 255, cards of other than 14 to 19 digits or with a
    wrong check digit and phones of other than 10 to 15 digits are dropped.
    Places count code points. A null text has no matches; a column named
    ``found`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        hint = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(HINTS[kind])
        spans = F.filter(_matches(text, F.lit(pattern), kind, rank), lambda s: _valid(kind, s["value"]))
        kinds.append(F.when(hint, spans).otherwise(F.array().cast(SPAN)).alias(kind))
    return docs.withColumn("found", F.struct(*kinds))


def _words(text: str) -> Column:
    """The distinct words of a text, without those inside e-mail addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(F.col(text))
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(WORD), 0))


def _spread(items: DataFrame, name: str) -> DataFrame:
    """Per item of column ``name``: in how many texts it stands, and a number for the set of these texts.

    Items with the same set have the same counts with anything else, so one pair
    can stand for all of them.
    """
    same = F.xxhash64(F.bit_xor("text_hash"), F.bit_xor(F.xxhash64("text_hash")))
    return items.groupBy(name).agg(F.count(F.lit(1)).alias(f"n_{name}"), same.alias(f"{name}_set"))


def _mutual_information(both: Column, n_word: Column, n_value: Column, total: Column) -> Column:
    """Pointwise, of a word and a value that share ``both`` of ``total`` texts, with :data:`PRIOR` texts of chance."""
    by_chance = n_value / total
    return F.log((both + PRIOR * by_chance) / (n_word + PRIOR) / by_chance)


def revealing_words(docs: DataFrame, held: DataFrame, total: int, limit: float = 0.9) -> DataFrame:
    """``(text_hash, words)``: the words of a text that disclose a value in it.

    ``docs`` has text_hash and text of every document, ``held`` text_hash, text,
    values and emails of each distinct text with personal data; there are ``total``
    distinct texts. A word discloses a value if they stand anywhere in the same
    texts and their mutual information reaches ``limit`` of the value's information
    content. Where they share one text only, the word must be part of an e-mail
    address in it. All counts are of distinct texts, so copies make neither a word
    nor a value look common.
    """
    all_texts = F.lit(float(max(total, 1)))
    values = stored(_spread(held.select("text_hash", F.explode("values").alias("value")), "value"), "values")

    def discloses(both: Column, n_value: Column) -> Column:
        information = F.log(all_texts / n_value)
        return (information > 0) & (_mutual_information(both, F.col("n_word"), n_value, all_texts) >= limit * information)

    # The best partner of a word stands in just its texts, or else is the most common value.
    most = F.lit(values.agg(F.max("n_value")).first()[0] or 1)
    partner = F.least("n_word", most)
    rare = discloses(partner, partner)

    # A word that is too common among these texts alone is so among all: only the others are counted everywhere.
    word = F.col("word")
    near = held.select("text_hash", "emails", F.explode(_words("text")).alias("word"))
    near = near.select("text_hash", "word", F.exists("emails", lambda e: F.contains(F.lower(e), word)).alias("in_address"))
    near = stored(near, "near_words")
    candidates = stored(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).where(rare).select("word"), "candidate_words")
    bloom = bloom_blocks(candidates, "word")

    def placed(texts: DataFrame) -> DataFrame:
        found = texts.select("text_hash", F.explode(_words("text")).alias("word"))
        return with_possible(found, "word", bloom).where("possible").select("text_hash", "word")

    # Most texts have no copy, and their words are counted before anything is shuffled.
    copied = stored(docs.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_hash"), "copied_texts")
    texts = with_possible(docs, "text_hash", bloom_blocks(copied, "text_hash"))
    each_once = placed(texts.where("not possible")).union(placed(texts.where("possible")).distinct())
    words = stored(_spread(each_once, "word").where(rare), "rare_words")

    near = stored(with_possible(near, "word", bloom).where("possible").drop("possible").join(words, "word"), "near_rare_words")
    value_sets = join_lookup(held.select("text_hash", F.explode("values").alias("value")), values, ["value"], ["text_hash"], "inner")
    value_sets = value_sets.select("text_hash", "value_set", "n_value").distinct()
    pairs = stored(near.select("text_hash", "word_set", "n_word").distinct().join(value_sets, "text_hash"), "near_pairs")
    disclosing = (
        pairs.groupBy("value_set", "word_set", "n_value", "n_word")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(discloses(F.col("both"), F.col("n_value")))
        .select("value_set", "word_set", "both")
    )
    marked = join_lookup(pairs, disclosing, ["value_set", "word_set"], ["text_hash"], "inner").groupBy("text_hash", "word_set").agg(F.max("both").alias("both"))
    sure = near.join(marked, ["text_hash", "word_set"]).where("both > 1 or in_address")
    return sure.groupBy("text_hash").agg(F.sort_array(F.collect_set("word")).alias("words"))


def _any_of(words: str) -> Column:
    """A pattern for the whole words of an array column, in any case."""
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def disclosures(docs: DataFrame, limit: float = 0.9) -> DataFrame:
    """``(doc_id, found, terms, words)`` per row of ``docs``.

    ``found`` is that of :func:`find_personal_data`, ``words`` the revealing
    words of the document (null if none) and ``terms`` the spans of all their
    occurrences in it.
    """
    placed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = F.concat(*[f"found.{kind}" for kind in PATTERNS])
    # Only texts with personal data, which are few, go on whole.
    found = find_personal_data(placed).withColumn("text", F.when(F.size(spans) > 0, F.col("text")))
    found = stored(found, "personal_data")
    held = found.where("text is not null").dropDuplicates(["text_hash"])
    held = stored(
        held.select("text_hash", "text", F.array_distinct(F.transform(spans, lambda s: s["value"])).alias("values"), F.col("found.email.value").alias("emails")),
        "texts_with_data",
    )
    total = found.select("text_hash").distinct().count()
    words = revealing_words(placed.select("text_hash", "text"), held, total, limit)
    terms = _matches(F.col("text"), _any_of("words"), "term", len(PATTERNS))
    marked = held.join(words, "text_hash").select("text_hash", "words", terms.alias("terms"))
    return join_lookup(found.drop("text"), marked, ["text_hash"], ["doc_id"]).select(
        "doc_id", "text_hash", "found", F.coalesce("terms", F.array().cast(SPAN)).alias("terms"), "words"
    )


def sanitize(docs: DataFrame, limit: float = 0.9) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``[EMAIL]``, and revealing words removed."""
    place = F.struct("doc_id", "text_hash")
    words = disclosures(docs, limit).where("words is not null").select(place.alias("_place"), F.col("words").alias("_words"))
    placed = docs.withColumn("_place", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    masked = join_lookup(placed, words.distinct(), ["_place"], ["_place"])
    for kind in PATTERNS:
        masked = masked.withColumn("text", _masked(F.col("text"), kind))
    # Words go last, as an address that lost its name would no longer be found; masks are put back as they are.
    masks = "|".join(re.escape(mask) for mask in MASKS.values())
    cleared = F.regexp_replace("text", F.concat(F.lit(f"({masks})|"), _any_of("_words")), F.lit("$1"))
    return masked.withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(cleared)).select(docs.columns)


def _masked(text: Column, kind: str) -> Column:
    pattern = F.lit(PATTERNS[kind])

    def joined(found: Column) -> Column:
        def after(i: Column) -> Column:
            value = F.get(found, i)
            return F.coalesce(F.when(value.isNotNull() & _valid(kind, value), F.lit(MASKS[kind])).otherwise(value), F.lit(""))

        return F.array_join(F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, after(i))), "")

    return let(F.regexp_extract_all(text, pattern, 0), lambda found: F.when(F.size(found) > 0, joined(found)).otherwise(text))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
