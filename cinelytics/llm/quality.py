"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its shares (symbols, capitals, repeated
lines, repeated phrases) lies above a cutoff. Nobody sets the cutoffs by hand: a
labelled holdout decides, for each stratum, which of them reject good documents
rarely enough. "Rarely enough" is an exact binomial statement, so a cutoff that
looks fine on few labels is not taken.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import join_lookup, let, words

#: Candidate cutoffs of every rule, from lenient to strict.
CUTOFFS = {
    "symbol_share": [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "dup_line_share": [0.8, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2],
}
#: The order in which the rules are tightened together: each by one cutoff in turn.
PATH = [(rule, cuts[step]) for step in range(max(map(len, CUTOFFS.values()))) for rule, cuts in CUTOFFS.items() if step < len(cuts)]


def _repeated_words(w: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Windows are sorted by half of their hash with the position in the other
    half, which keeps the sort on plain numbers; windows that meet a neighbour
    there are compared by the whole hash.
    """

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def half(x: Column) -> Column:
        return F.shiftright(x, 32)

    def beside_equal(items: Column, key) -> Column:
        return F.filter(items, lambda x, i: (key(x) == key(F.get(items, i - 1))) | (key(x) == key(F.get(items, i + 1))))

    packed = F.when(
        F.size(w) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.shiftleft(window(i), 32).bitwiseOR(i.cast("bigint")),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    likely = let(F.sort_array(packed), lambda s: beside_equal(s, half))
    exact = F.transform(
        likely,
        lambda x: let(
            x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"), lambda i: F.struct(window(i).alias("hash"), i.alias("at"))
        ),
    )
    repeated = let(F.sort_array(exact), lambda s: beside_equal(s, lambda x: x["hash"]))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return let(
        starts,
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("bigint"),
            lambda total, covered: total + covered,
        ),
    )


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``counts`` of longs, the numbers that the rules use.

    Its fields: n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines
    and n_repeat_words. A null text counts as one without words. An older
    column named ``counts`` is replaced.
    """
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    of_words = let(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
        ),
    )
    counts = {
        "n_words": F.col("_words.n"),
        "word_chars": F.col("_words.chars"),
        "n_symbols": F.size(F.split(value, r"[#*$%&|<>]")) - 1,
        "n_capitals": F.size(F.split(value, r"\p{Lu}")) - 1,
        "n_lines": F.col("_lines.n"),
        "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"),
        "n_repeat_words": F.col("_words.repeated"),
    }
    return (
        docs.withColumns({"_words": of_words, "_lines": of_lines})
        .withColumn("counts", F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()]))
        .drop("_words", "_lines")
    )


def shares() -> dict[str, Column]:
    """The share that each rule looks at, from the column that :func:`text_counts` adds."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"counts.{part}"), F.col(f"counts.{whole}")), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def binomial_tail(rejected: Column, total: Column, risk: float) -> Column:
    """P(at most ``rejected`` of ``total``) when each is rejected with chance ``risk``.

    The sum is exact; the terms are carried as logarithms, so large holdouts do
    not underflow.
    """
    odds = math.log(risk / (1 - risk))
    first = total * F.lit(math.log(1 - risk))
    start = F.struct(first.cast("double").alias("log_term"), F.exp(first).cast("double").alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["log_term"] + F.log((total - i + 1) / i) + F.lit(odds)
        return F.struct(term.cast("double").alias("log_term"), (state["sum"] + F.exp(term)).cast("double").alias("sum"))

    steps = F.when(rejected >= 1, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.aggregate(steps, start, add, lambda s: s["sum"])


def controlled_cutoffs(holdout: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule, null where none is safe.

    ``holdout`` has the stratum, the ``counts`` of :func:`text_counts` and a
    boolean ``good``. With probability 1 - ``error`` no stratum loses more than
    ``risk`` of its good documents to the rules together. The rules are tested
    together along :data:`PATH`, up to the first step that fails; as the order is
    fixed, this needs no correction, and ``error`` is shared out among the strata
    only. Any cutoffs up to there are safe, since laxer ones lose no more. Among
    these, the one that separates good from bad best wins for each rule, the more
    lenient on a tie; a rule that catches no bad document stays off.
    """
    rules = shares()
    hits = [rules[rule] > cut for rule, cut in PATH]
    # A document that one step rejects is rejected by all later ones.
    first = F.coalesce(*[F.when(hit, F.lit(at)) for at, hit in enumerate(hits)], F.lit(len(PATH)))
    cases = F.explode(
        F.array(
            *[
                F.struct(F.lit(at).alias("at"), F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), hit.alias("hit"))
                for at, ((rule, cut), hit) in enumerate(zip(PATH, hits))
            ]
        )
    )
    counted = (
        holdout.select(F.col(stratum).alias("stratum"), "good", first.alias("first"), cases.alias("c"))
        .groupBy("stratum", "c.at", "c.rule", "c.cutoff")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(F.col("good") & (F.col("first") <= F.col("c.at"))).alias("lost_together"),
            F.count_if(F.col("good") & F.col("c.hit")).alias("lost"),
            F.count_if(~F.col("good")).alias("n_bad"),
            F.count_if(~F.col("good") & F.col("c.hit")).alias("caught"),
        )
    )
    strata = counted.agg(F.count_distinct("stratum")).scalar()
    # Above the expected number of losses the tail is no less than about a half: no need to sum it.
    few = F.col("lost_together") <= F.col("n_good") * risk
    chance = F.when(few, binomial_tail(F.col("lost_together"), F.col("n_good"), risk))
    tested = counted.withColumn("safe", F.coalesce(chance <= F.lit(error) / strata, F.lit(False)))
    gain = F.try_divide("x.caught", "x.n_bad") - F.try_divide("x.lost", "x.n_good")
    path = tested.groupBy("stratum").agg(
        F.min(F.when(~F.col("safe"), F.col("at"))).alias("failed"),
        F.collect_list(F.struct("at", "rule", "cutoff", "caught", "n_bad", "lost", "n_good")).alias("steps"),
    )
    best = (
        path.select("stratum", "failed", F.explode("steps").alias("x"))
        .where(F.col("failed").isNull() | (F.col("x.at") < F.col("failed")))
        .withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("stratum", F.col("x.rule").alias("rule"))
        .agg(F.max_by("x.cutoff", F.struct("gain", -F.col("x.at"))).alias("cutoff"))
    )
    return best.groupBy("stratum").pivot("rule", list(CUTOFFS)).agg(F.first("cutoff"))


def judge(counted: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``counted`` (from :func:`text_counts`) with booleans ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated phrases.
    ``kept``: not failed, and no share above its stratum's cutoff. ``labels``
    has doc_id and quality (1 good, 0 bad); a document labelled both ways counts
    as bad, rows without id or quality are left out. A stratum with too few
    labels to prove any cutoff safe keeps all that pass the base rules; null is
    a stratum of its own. Rows are judged one by one: repeated rows and ids
    stay. ``counted`` is read twice, so store it first.
    """
    base_failed = (F.col("counts.n_words") < 50) | (
        100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words")
    )
    group = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    marks = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    holdout = counted.where(~base_failed).select("doc_id", group.alias("stratum"), "counts").join(marks, "doc_id")
    cutoffs = controlled_cutoffs(holdout, "stratum").select(F.col("stratum").alias("_stratum"), F.struct(*CUTOFFS).alias("_cut"))
    over = F.lit(False)
    for rule, share in shares().items():
        over = over | F.coalesce(share > F.col(f"_cut.{rule}"), F.lit(False))
    return (
        join_lookup(counted.withColumn("_stratum", group), cutoffs, ["_stratum"], ["doc_id"])
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & ~over})
        .drop("_stratum", "_cut")
    )
