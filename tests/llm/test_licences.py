import random
import re

from cinelytics.llm.licence_texts import BSD_END, BSD_START, BSD_THIRD, GNU_HEADER, MIT, TEMPLATES
from cinelytics.llm.licences import licence_notices


def words(text):
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def best_dice(text, template):
    """The highest Dice coefficient of any stretch of the text that is about as long as the template."""
    w, t = words(text), words(template)
    pairs, wanted = list(zip(w, w[1:])), set(zip(t, t[1:]))
    best = 0
    for start in range(len(pairs)):
        for length in {len(wanted), len(t) - 1}:
            span = set(pairs[start : start + length])
            best = max(best, 2 * len(span & wanted) / (len(span) + len(wanted)))
    return best


# Documents made up for the tests.
TEXTS = [
    "Some words.\nLicensed under the Apache License, Version 2.0.",
    "Intro here. This work is licensed under the GNU General Public License version 3! More.",
    "licensed UNDER cc by-nc 4.0",
    "The licence of a fisherman under the law is not the MIT of the north.",
    "",
    None,
    "word " * 50000 + ".\nReleased under the MIT License.",
    "A line wrapped after: this work is licensed under the\nGNU Affero General Public\nLicense, version 3. Then more.",
    "# SPDX-License-Identifier: ISC\nimport this\n# SPDX-License-Identifier: GPL-2.0-only\nimport that",
    "Copyright 2020 Someone\n" + MIT.replace("\n", "\n * "),
    "Copyright 2020 Someone\n" + BSD_START + BSD_END,
    "Copyright 2020 Someone\n" + BSD_START + BSD_THIRD + BSD_END,
    GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    GNU_HEADER.format(name="GNU General Public License", version=2).replace("program", "library"),
    "SPDX-License-Identifier:",
]
EXPECTED = {
    0: ["Apache-2.0"],
    1: ["GPL-3.0"],
    2: ["CC-BY-NC-4.0"],
    6: ["MIT"],
    7: ["AGPL-3.0"],
    8: ["ISC", "GPL-2.0-only"],
    9: ["MIT"],
    10: ["BSD-2-Clause"],
    11: ["BSD-3-Clause"],
    12: ["AGPL-3.0"],
    13: ["GPL-2.0"],
}


def found(docs):
    rows = {}
    for r in sorted(licence_notices(docs).collect(), key=lambda r: (r.doc_id, r.start_word)):
        rows.setdefault(r.doc_id, []).append(r)
    return rows


def test_notices_of_all_lengths(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, licence string, pair int")
    got = found(docs.union(docs))
    assert {i: [r.licence for r in rows] for i, rows in got.items()} == EXPECTED
    assert (got[6][0].start_word, got[6][0].end_word, got[6][0].dice) == (50000, 50005, 1.0)
    assert licence_notices(docs.where("false")).collect() == []


def test_changed_notices_equal_plain_comparison(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(120):
        name, template = rng.choice(TEMPLATES)
        notice = words(template)
        for _ in range(rng.randrange(0, max(2, len(notice) // 4))):
            notice[rng.randrange(len(notice))] = f"other{rng.random()}"
        texts.append(" ".join(["some", "text", "of", "the"] * rng.randrange(3) + notice + ["and", "the", "rest"] * rng.randrange(3)))
    got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for i, text in enumerate(texts):
        best = max(best_dice(text, template) for _, template in TEMPLATES)
        # Words that repeat within a stretch count there, but not in the plain sets: a small margin.
        assert i in got if best >= 0.85 else i not in got if best < 0.8 else True, (best, text)
        for r in got.get(i, []):
            assert r.dice <= max(best_dice(text, t) for name, t in TEMPLATES if name == r.licence) + 0.01


def test_text_of_many_short_lines(spark):
    lines = ["a short line"] * 20_000 + ["Licensed under CC BY 4.0."] * 1_000
    rows = found(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"))
    assert len(rows[1]) == 1_000 and {r.licence for r in rows[1]} == {"CC-BY-4.0"}
