import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelytics.llm.bpe import FragmentEncoder, certain_cuts, encode_documents, letter_cuts, tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
PARTS = FragmentEncoder(open(PATH, encoding="utf-8").read())


def whole(text):
    ids = WHOLE.encode(text, add_special_tokens=False).ids
    return ids, WHOLE.decode(ids, skip_special_tokens=False)


def by_fragments(text):
    ids, decoded = PARTS.encode(text)
    return ids.tolist(), decoded


def test_cuts_are_white_space():
    assert sorted(certain_cuts(WHOLE)) == ["\t", "\n", "\x0b", "\x0c", "\r", " "]


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'slldvre<|>endoftx\x1c\x85\xa0́Σİ"))))
def test_fragments_encode_as_the_whole_text(text):
    assert by_fragments(text) == whole(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("fqjxzvkaeTQJ',1 ")))
def test_words_cut_between_letters_encode_as_the_whole_word(text):
    assert by_fragments(text) == whole(text)


def test_parts_of_words_are_encoded_once():
    assert {"fq", "jx"} <= set(letter_cuts(WHOLE)) and "th" not in letter_cuts(WHOLE)
    PARTS.forget()
    assert by_fragments("halfquiet HALFqueen halfqjx") == whole("halfquiet HALFqueen halfqjx")
    assert set(PARTS.starts) == {"half", "HALF", "q", "j"}


def test_special_strings_and_contractions():
    for text in ["a<|endoftext|>b we'll I'm 's", "<|start oftext|> <|startoftext|>", "ΟΔΟΣ ΟΔΟΣ. ​ \xa0 x", "don' t"]:
        assert by_fragments(text) == whole(text)


def test_documents(spark):
    texts = [None, "", "Hello, World!", "Hello, World!", "word " * 40000, "x" * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, decoded int")
    found = {r.doc_id: (r.token_ids, r.decoded) for r in encode_documents(docs, PATH).collect()}
    assert found == {i: whole(t or "") for i, t in enumerate(texts)}
    assert encode_documents(docs.where("false"), PATH).collect() == []
