import hashlib
import json
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelytics.llm.alignment import Aligner, tokenizer_links
from cinelytics.llm.bpe import byte_alphabet, rank_encoder, tokenizer_file


def plain_alignment(text, a, b):
    """Groups and links by comparing the byte ranges of all tokens of the whole text."""
    alphabet = byte_alphabet()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], [], []

    def ranges(parts):
        at, found = 0, []
        for p in parts:
            found.append((at, at + len(p)))
            at += len(p)
        return found

    a_at, b_at = ranges(a_bytes), ranges(b_bytes)
    links = [(x, y) for x, r in zip(a_ids, a_at) for y, s in zip(b_ids, b_at) if r[0] < s[1] and s[0] < r[1]]
    groups, low = [], 0
    for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
        inside = [[i for i, r in zip(ids, at) if low <= r[0] and r[1] <= end] for ids, at in ((a_ids, a_at), (b_ids, b_at))]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        low = end
    return a_ids, b_ids, groups, links


def test_links_equal_plain_ones(spark):
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    rng = random.Random(2)
    words = "The token's été naïve 12,345 straße\n \t  x<|endoftext|>y <s> 你好 мир 👍🏽 don't ... é   \x00 \x1c 　 a-b".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 25))) for _ in range(60)]
    texts += ["", None, " ", "  lead", "trail  ", "a \n b", "has ▁ inside", "one", "two words"] + [texts[0]] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as copies", "'x' as pairs", "2 as n_a")

    plain = [plain_alignment(t or "", a, b) for t in texts]
    held = Counter(pair for *_, links in plain for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for pairs_at_once in (10**6, 40):  # in one pass and in several
        links, table = tokenizer_links(docs, a_file, b_file, pairs_at_once)
        got = {r.doc_id: r for r in links.collect()}
        assert len(got) == len(texts)
        for i, (a_ids, b_ids, groups, pairs) in enumerate(plain):
            row = got[i]
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a_ids), len(b_ids), len(groups), len(pairs)), texts[i]
            assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            assert row.n_best == sum(held[p] == best[p[0]] for p in pairs)
            assert row.count_sum == sum(held[p] for p in pairs)
        assert {(r.a_id, r.b_id): r.docs for r in table.collect()} == held


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    links, table = tokenizer_links(none, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    assert links.count() == table.count() == 0


def test_words_aligned_together_equal_words_aligned_alone():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    words = ["a", "strawberries", "été", "映画", "🙂x", "qzxvkjwq", "</s>"]
    tokens_a = [aligner.a.encode(" " + w, add_special_tokens=False).ids for w in words]
    tokens_b = aligner.b.encode(words)
    together = list(aligner.align(tokens_a, tokens_b))
    assert together == [next(aligner.align([x], [y])) for x, y in zip(tokens_a, tokens_b)]
    for (groups, pairs, n_a), x, y in zip(together, tokens_a, tokens_b):
        sides = [group.split("|") for group in groups.split(";")]
        assert [",".join(side) for side in zip(*sides)] == [",".join(map(str, t)) for t in (x, y)]
        assert n_a == len(x) and len(pairs) == 8 * (len(x) + len(y) - len(sides))


def test_new_words_are_encoded_together():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    calls = []
    encode = aligner._encode_a
    aligner._encode_a = lambda text: calls.append(text) or encode(text)
    text = " ".join(f"w{i}x" for i in range(400))
    # The mark in the last text is not given back by B, which must not spoil its neighbours.
    texts = [text, text + "映画", "  two  gaps ", "a ▁ b"]
    found = [(groups, links.tolist(), n_a) for groups, links, n_a in aligner.aligned(texts)]
    assert len(calls) < 20 + 400 and sum(len(c) > 1000 for c in calls) == 1
    assert found[0][2] == len(aligner.a.encode(" " + text, add_special_tokens=False).ids)
    for text, (groups, links, n_a) in zip(texts, found):
        a_ids, _, plain, pairs = plain_alignment(text, aligner.a, aligner.b)
        assert (groups, n_a) == (";".join(plain), len(a_ids))
        assert links == [x * aligner.b.vocab_size() + y for x, y in pairs]


def test_rank_encoder_gives_the_same_ids():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, fast = Tokenizer.from_str(definition), rank_encoder(definition)
    plain.encode_special_tokens = True
    rng = random.Random(5)
    entries = [plain.decode([i]) for i in range(0, 50_000, 7)]
    signs = [chr(c) for c in range(0x250)]
    texts = ["".join(rng.choices(signs, k=40)) for _ in range(500)] + [c + "s" + c + " " + c for c in signs]
    texts += [e for e in entries if max(e, default="") < "\u0250"] + ["I'll <|endoftext|> don't", "a \n\n  b\t "]
    assert [fast.encode_ordinary(t) for t in texts] == [f.ids for f in plain.encode_batch(texts, add_special_tokens=False)]

    for change in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": None}):
        assert rank_encoder(json.dumps(json.loads(definition) | change)) is None
