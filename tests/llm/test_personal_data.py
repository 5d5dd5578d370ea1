import math
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cinelytics.llm.personal_data import disclosures, find_personal_data, sanitize, spans_text
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return ",".join(x[-1] for x in sorted(found))


# Addresses and numbers made up for the tests.
TEXTS = [
    None,
    "",
    "mail a.b@c.de, x@y.org_z@w.net a@b@c.d.e @ 😀 é+1 (017) 555-7713 end",
    "ips 1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.255 12.34.56.78x 1.2.3",
    "card 4111 1111 1111 1111, 4111111111111112 and 5500-0000-0000-0004 0 1 2; +4111111111111111",
    "a" * 900 + " " + "1." * 900 + " " + "7 " * 900 + "a@" + "b." * 900 + "c",
    "+1((((" * 300,
]


def spans_of(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    every = F.concat(*[f"found.{k}" for k in PLAIN])
    return {r.doc_id: r.s for r in find_personal_data(docs).select("doc_id", spans_text(every).alias("s")).collect()}


def test_matches_plain_patterns(spark):
    assert spans_of(spark, TEXTS) == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_very_long_runs_take_linear_time(spark):
    long = "a" * 200000 + " " + "1." * 5000 + " " + "7 " * 50000 + "a@" + "b." * 50000 + "c"
    assert spans_of(spark, [long])[0].startswith("email:") is False
    assert spans_of(spark, [long])[0].count("email:") == 1


def test_matches_plain_patterns_on_random_texts(spark):
    texts = []

    @settings(max_examples=1500, database=None)
    @given(st.text(st.sampled_from("ab@.-_+ ()0123456789é"), max_size=60))
    def gather(text):
        texts.append(text)

    gather()
    assert spans_of(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


def test_revealing_words(spark):
    rows = [(i, f"Doctor Quillfeather number {i} writes from quill@hospital.org about the weather.") for i in range(5)]
    rows += [(i, f"Someone writes number {i} about the weather to nobody from here.") for i in range(5, 60)]
    rows += [(60, "Quillfeather is a word here."), (61, None), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.words, [(s.start, s.end) for s in r.terms]) for r in disclosures(docs, limit=0.85).collect()}
    assert found[0] == (["doctor", "quillfeather"], [(0, 6), (7, 19)]) and found[7] == found[60] == found[61] == (None, [])
    clean = {r.doc_id: r.text for r in sanitize(docs, limit=0.85).collect()}
    assert clean[1] == "  number 1 writes from [EMAIL] about the weather." and clean[7] == rows[7][1] and clean[61] is None
    assert disclosures(docs.where("false")).collect() == []


def test_copies_do_not_hide_disclosures(spark):
    # A name and an address made up for the test.
    rows = [(i, f"Some words about the weather, number {i}.") for i in range(500)]
    rows += [(500 + i, f"Words by Quillfeather, quill@hospital.org, number {i % 3}.") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.words for r in disclosures(docs).collect()}
    assert all(found[i] == (["quillfeather"] if i >= 500 else None) for i in range(800))


def test_values_that_occur_once(spark):
    # Names and addresses made up for the test.
    rows = [(i, f"Some words about the weather, number {i}.") for i in range(500)]
    rows += [(500, "Some words by Quillfeather, quillfeather@hospital.org about the weather."), (501, "Email weather, a@b.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.words for r in disclosures(docs).collect()}
    # "Email" stands beside one address and nowhere else, but nothing ties it to the person.
    assert found.pop(500) == ["quillfeather"] and set(found.values()) == {None}
    clean = {r.doc_id: r.text for r in sanitize(docs).collect()}
    assert clean[500] == "Some words by , [EMAIL] about the weather." and clean[501] == "Email weather, [EMAIL]"


def test_chance_words_do_not_count(spark):
    """Texts of random words: every rare word stands beside some value, and none reveals it."""
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) + (f" 10.0.{i % 250}.{i}" if i < 250 else "")) for i in range(2000)]
    found = disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("words is not null").count() == 0 and found.where("size(found.ip) = 1").count() == 250


def plain_revealing_words(docs, limit=0.9):
    """By the definition, over all pairs of words and values; docs: {doc_id: text}."""
    texts = {t for t in docs.values() if t}
    held = {t: {v for kind, p in PLAIN.items() for m in re.finditer(p, t) if valid(kind, v := m[0])} for t in texts}
    words = {t: set(re.findall(r"(?<![^\W_@.])(?<![@.])[^\W\d_]{3,}(?![^\W_]|@)", re.sub(PLAIN["email"], " ", t).lower())) for t in texts}
    total = len(set(docs.values()))
    with_word, with_value = (Counter(x for t in texts for x in of[t]) for of in (words, held))
    both = Counter((w, v) for t in texts for w in words[t] for v in held[t])

    def reveals(w, v):
        chance = with_value[v] / total
        gain = math.log((both[w, v] + 0.5 * chance) / (with_word[w] + 0.5) / chance)
        return chance < 1 and gain >= limit * -math.log(chance)

    def sure(t, w, v):
        return both[w, v] > 1 or any(w in m[0].lower() for m in re.finditer(PLAIN["email"], t))

    return {i: sorted({w for w in words.get(t, ()) for v in held[t] if reveals(w, v) and sure(t, w, v)}) for i, t in docs.items()}


def test_revealing_words_equal_plain_ones(spark):
    # Names, addresses and numbers made up for the test.
    rng = random.Random(8)
    people = [(f"{a}{b}", f"{a}.{b}@mail{i % 3}.org", f"10.1.{i}.7") for i, (a, b) in enumerate(zip(["anna", "bert", "cleo", "dora", "emil"], ["lund", "moor", "nash", "otto", "penn"]))]
    common = "some words about the weather and more of this kind here".split()
    docs = {}
    for i in range(400):
        name, email, ip = rng.choice(people)
        parts = rng.choices(common, k=12) + rng.choice([[], [], [], [name], [name, email], [email, ip, name], [email.split(".")[0], email]])
        rng.shuffle(parts)
        docs[i] = " ".join(parts)
    docs |= {400 + i: docs[i] for i in range(0, 400, 7)} | {900: None, 901: "", 902: "zoe writes from zoe@lake.org"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for limit in (0.9, 0.6):
        expected = plain_revealing_words(docs, limit)
        assert {r.doc_id: r.words or [] for r in disclosures(frame, limit).collect()} == expected and expected[902] == ["zoe"]


def test_words_far_from_the_value(spark):
    # A name and an address made up for the test; parts of an address are no words of the text.
    rows = [(i, f"Some words about the weather, number {i}.") for i in range(500)]
    rows += [(500 + n, "Quillfeather: " + "some words about the weather " * 50 * n + "1.2.3.4 q@old-hospital.org") for n in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.words for r in disclosures(docs).collect()}
    assert found.pop(501) == found.pop(502) == ["quillfeather"] and set(found.values()) == {None}
