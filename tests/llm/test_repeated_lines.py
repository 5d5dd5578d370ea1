from cinelytics.llm.repeated_lines import remove_repeated_lines

# Texts made up for the tests.
A, B, C, D = ("alpha one two three", "beta four five", "gamma six seven eight nine", "delta ten")


def removed(spark, rows, min_words=6):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(docs, min_words).collect()}


def brute_force(docs, min_words):
    """Every run of lines against every earlier place."""
    where = {}
    texts = {i: t.split("\n") for i, t in docs}
    for i in sorted(texts):
        for a in range(len(texts[i])):
            for b in range(a + 1, len(texts[i]) + 1):
                run = tuple(texts[i][a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    where.setdefault(run, []).append((i, a))
    gone = {i: set() for i in texts}
    for run, places in where.items():
        for i, a in places[1:]:
            gone[i] |= set(range(a, a + len(run)))
    return {i: ("\n".join(x for k, x in enumerate(t) if k not in gone[i]), len(gone[i])) for i, t in texts.items()}


def test_later_runs_go_and_first_ones_stay(spark):
    rows = [(1, "\n".join([A, B, C])), (2, "\n".join([D, A, B])), (3, "\n".join([B, D])), (4, "\n".join([A, B, C]))]
    found = removed(spark, rows)
    assert found == {1: (rows[0][1], 0), 2: (D, 2), 3: (rows[2][1], 0), 4: ("", 3)}


def test_agrees_with_comparing_all_runs(spark):
    import random

    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice([A, B, C, D, f"own {i} {k}"]) for k in range(rng.randrange(1, 9)))) for i in range(60)]
    assert removed(spark, rows) == brute_force(rows, 6)


def test_odd_rows(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(5000))
    rows = [(None, f"{A}\n\n{B}"), (5, None), (6, ""), (7, f"{A}\n\n{B}"), (8, long), (9, long), (10, D), (10, D)]
    found = removed(spark, rows)
    assert found == {None: (rows[0][1], 0), 5: (None, 0), 6: ("", 0), 7: ("", 3), 8: (long, 0), 9: ("", 5000), 10: (D, 0)}
    assert removed(spark, []) == {}


def test_extra_columns_stay(spark):
    docs = spark.createDataFrame([(1, A, 7, "x")], "doc_id int, text string, lines_removed int, digest string")
    assert remove_repeated_lines(docs).collect()[0].asDict() == {"doc_id": 1, "text": A, "lines_removed": 0, "digest": "x"}
