import random

from cinelytics.operators.components import bipartite_components, connected_components


def test_shuffled_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(4).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a int, b int")
    found = connected_components(chain, "a", "b").collect()
    assert len(found) == 300 and {r.component for r in found} == {0}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(3, 3), (None, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a int, b int"), "a", "b").collect()}
    assert found == {x: find(x) for x in root}


def test_bipartite_components_keep_lone_nodes(spark):
    edges = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (None, 30)], "user int, movie int")
    found = {r.movie: r.label for r in bipartite_components(edges, "user", "movie").collect()}
    assert found == {10: 10, 11: 10, 12: 10, 20: 20}
