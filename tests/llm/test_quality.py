import random
import re

from cinelytics.llm.quality import controlled_cutoffs, text_counts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_ones(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a b", "é 😀# a", "a a a a"]
    texts += ["".join(rng.choice(["a ", "b ", "c# ", "\n", "d\t"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_counts(docs).collect():
        c = r.counts
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == plain_counts(r.text), r.text


def test_cutoffs_need_few_labels(spark):
    # 59 good labels without a loss prove a risk of 5 % at an error of 5 %; two strata need 72.
    counts = "n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long"

    def cutoffs(sizes, lost=0):
        rows = [(s, True, (100, 500, 100 if i < lost else 0, 5, 10, 0, 0)) for s, n in sizes.items() for i in range(n)]
        rows += [(s, False, (100, 500, 40, 5, 10, 0, 0)) for s in sizes for _ in range(5)]
        found = controlled_cutoffs(spark.createDataFrame(rows, f"lang string, good boolean, counts struct<{counts.replace(' long', ':long')}>"), "lang")
        return {r.stratum: (r.symbol_share, r.capital_share, r.dup_line_share, r.repeat_share) for r in found.collect()}

    assert cutoffs({"en": 59}) == {"en": (0.05, None, None, None)} and cutoffs({"en": 58}) == {}
    assert cutoffs({"en": 72, "de": 71}) == {"en": (0.05, None, None, None)}
    assert cutoffs({"en": 59}, lost=1) == {}
