import random

import xxhash

from cinelytics.llm.simhash import _with_neighbours, fingerprint, links, near_duplicates, one_of_each_group


def plain_fingerprint(text, shingle=4):
    words = [w.decode() for w in text.encode().split()]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=4):
    """Components by comparing all pairs; prints: {doc_id: fingerprint}."""
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in prints}


def test_fingerprint_counts_every_shingle():
    for text in ["", " \n", "One", "one Two three", "A b c D a b C d a b c d", "É é ß x y z w", "a b\tc\x0bd\re f\x0cg"]:
        assert fingerprint(text, 4) == plain_fingerprint(text), text


def test_links_join_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    for base in values[:25]:
        for _ in range(4):
            near = base
            for bit in rng.sample(range(64), rng.randrange(1, 8)):
                near ^= 1 << bit
            values.append(near)
    values = sorted(set(values))
    expected = groups(dict(enumerate(values)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    root = {v: v for v in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in found:
        assert ((r.fingerprint ^ r.other) & (1 << 64) - 1).bit_count() <= 4
        root[find(r.fingerprint)] = find(r.other)
    for i, a in enumerate(signed):
        for j, b in enumerate(signed):
            assert (find(a) == find(b)) == (expected[i] == expected[j])


def test_components_of_odd_rows(spark):
    # Texts made up for the test.
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(4, "a b c d e f"), (2, "A  b c D e\nf"), (9, None), (7, ""), (8, "solo"), (8, "solo"), (None, "a b c d e f"), (5, long), (6, long + " z")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = sorted((str(r.doc_id), r.component_id) for r in near_duplicates(docs).collect())
    assert found == sorted([("4", 2), ("2", 2), ("9", 7), ("7", 7), ("8", 8), ("8", 8), ("None", 2), ("5", 5), ("6", 5)])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 7, 8]
    assert near_duplicates(docs.where("false")).collect() == []


def test_coarse_round_sets_lone_fingerprints_aside(spark):
    rng = random.Random(8)
    lone = [rng.getrandbits(62) for _ in range(200)]
    near = [lone[0] ^ 0b1111, lone[1] ^ (1 << 5 | 1 << 40)]
    prints = spark.createDataFrame([(v,) for v in lone + near], "fingerprint long")
    assert {r.fingerprint for r in _with_neighbours(prints, 4).collect()} == {*near, lone[0], lone[1]}
