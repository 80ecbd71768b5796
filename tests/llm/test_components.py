import random

from ledgerlake.llm.components import connected_components


def test_equals_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 900), rng.randint(0, 900)) for _ in range(500)]
    edges += [(i, i + 1) for i in range(2000, 2100)] + [(5000, i) for i in range(5001, 5400)] + [(7, 7)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: find(x) for x in parent}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
