from cinelytics.llm.benchmark_leaks import benchmark_leaks, without_leaks

# Questions and documents made up for the tests.
QUESTION = "A train leaves Leeds with 40 passengers and stops after 15 miles where 40 more people wait for the train to York."


def found(spark, docs, items=((1, QUESTION),)):
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(items), "item_id long, text string")
    leaks = benchmark_leaks(docs, benchmark).collect()
    kept = [r.doc_id for r in without_leaks(docs, benchmark).collect()]
    assert len(kept) == docs.count() - len({r.doc_id for r in leaks})
    return {(r.doc_id, r.item_id): r.altered for r in leaks}


def test_same_and_changed_questions(spark):
    changed = QUESTION.replace("40", "72").replace("15 miles", "9 km").replace("Leeds", "Hull")
    inconsistent = QUESTION.replace("40 more", "55 more")
    plain = "Nothing here has to do with any train at all, whatever people say about Leeds and the 40 passengers."
    docs = [(1, f"Intro words. {QUESTION} And more."), (2, f"Some text, {changed}"), (3, inconsistent), (4, plain)]
    assert found(spark, docs) == {(1, 1): False, (2, 1): True}


def test_punctuation_and_case_do_not_matter(spark):
    assert found(spark, [(1, QUESTION.replace(" ", " | ").replace("leaves", "LEAVES"))]) == {(1, 1): False}


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "short"), (4, QUESTION), (4, QUESTION), (5, "filler words here " * 30000 + QUESTION)]
    items = [(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (4, QUESTION)]
    expected = {(d, i): False for d in (4, 5) for i in (1, 4)}
    docs_frame = spark.createDataFrame(docs, "doc_id long, text string")
    leaks = benchmark_leaks(docs_frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.altered for r in leaks} == expected and len(leaks) == 4
    assert found(spark, []) == {}
    assert found(spark, [(1, QUESTION)], []) == {}


def test_values_of_several_words(spark):
    item = "The old farmer sold his brown horse to Tom for 12 coins before the long winter came over the hills."
    longer = item.replace("Tom", "Mary Ann").replace("12", "one hundred")
    assert found(spark, [(1, longer), (2, item)], [(1, item)]) == {(1, 1): True, (2, 1): False}


def test_longer_wording_in_the_middle(spark):
    item = " ".join(f"{a}{b}" for a in "abcdef" for b in "uvwxyz")
    longer = item.replace("cz", "some other words")
    assert found(spark, [(1, longer)], [(1, item)]) == {(1, 1): False}


def test_short_items(spark):
    docs = [(1, "Someone asked: why is the sky blue? Nobody knew."), (2, "why is the blue sky so wide")]
    assert found(spark, docs, [(1, "Why is the sky blue?")]) == {(1, 1): False}
