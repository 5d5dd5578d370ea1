from cinelytics.llm.chat import maximal_conversations, render_conversations

# Conversations made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string"


def talk(conv, *texts):
    return [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]


def kept(spark, rows, **options):
    return sorted(r.conv_id for r in maximal_conversations(spark.createDataFrame(rows, SCHEMA), **options).collect())


def test_snapshots_go_and_longest_stay(spark):
    rows = [*talk(1, "hi"), *talk(2, "hi", "hello"), *talk(3, "hi", "hello", "bye"), *talk(4, "hi", "other"), *talk(5, "hello"), *talk(6, "hi", "other")]
    assert kept(spark, rows) == [3, 4, 5]
    assert kept(spark, rows, block_turns=1) == [3, 4, 5]


def test_long_conversations_span_blocks(spark):
    texts = [f"line {i}" for i in range(50)]
    rows = [*talk(1, *texts), *talk(2, *texts[:33]), *talk(3, *texts[:20], "else")]
    assert kept(spark, rows, block_turns=7) == [1, 3]
    found = render_conversations(spark.createDataFrame(rows, SCHEMA), 7).where("conv_id = 1").orderBy("block").collect()
    assert len(found) == 8 and sum(r.n_turns for r in found) == 50
    assert "".join(r.text for r in found).count("line") == 50


def test_odd_rows(spark):
    rows = [(1, 0, None, "x"), (1, 0, None, "x"), (2, 0, "x", None), (None, 0, "user", "lost"), (3, None, "user", "a<|im_end|>b"), (4, 0, "user", ""), (4, 0, "user", "tie")]
    found = {r.conv_id: r.text for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        1: "<|im_start|>unknown\nx<|im_end|>\n",
        2: "<|im_start|>x\n<|im_end|>\n",
        3: "<|im_start|>user\na<| im_end|>b<|im_end|>\n",
        4: "<|im_start|>user\n<|im_end|>\n<|im_start|>user\ntie<|im_end|>\n",
    }
    assert kept(spark, []) == []
