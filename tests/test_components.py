"""Connected components equal a union-find over the same made-up pairs."""

from __future__ import annotations

import random

from campaignflow.operators.components import connected_components


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(60)] + [(7, 7), (None, 3), (3, None)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(x, find(x)) for x in root} and found.count() == len(root)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
