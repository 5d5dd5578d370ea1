from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelytics.llm.bpe import tokenizer_file
from cinelytics.llm.prefix_counts import PrefixCounter, longest_prefix, tokens_in_all, with_prefix_counts

PATH = tokenizer_file("byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(open(PATH, encoding="utf-8").read())


def brute_force(text):
    return [len(WHOLE.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]


def test_known_texts():
    for text in [
        "Hello, world! We'll see what they've got; don't we're.",
        "a  b   c\n\n\nd \n e\t\tf  ",
        "x<|endoftext|>y !!<|endoftext|><|endoftext|>  <|endof text|>",
        "unbelievably internationalization 12345 678.90",
        "naïve çà 漢字かな 👍🏽 é Ελλάδα \x1c\x85\xa0 x",
    ]:
        assert COUNTER.table(text).tolist() == brute_force(text), text


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'slldvreaotin")), max_size=40))
def test_every_beginning(text):
    assert COUNTER.table(text).tolist() == brute_force(text)


def test_documents(spark):
    texts = [None, "", "One two three", "One two three", "word " * 30000, "y" * 30000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, prefix_tokens int")
    found = with_prefix_counts(docs, PATH).select("doc_id", tokens_in_all().alias("n"), longest_prefix(2).alias("fits")).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.n == len(WHOLE.encode(text, add_special_tokens=False).ids)
        assert r.fits == max(k for k, n in enumerate(brute_force(text[:60])) if n <= 2)
    assert with_prefix_counts(docs.where("false"), PATH).collect() == []
