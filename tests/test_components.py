import random

import pytest
from accessweave.operators.components import ComponentsDidNotConverge, component_labels, connected_components


def brute_force(vertices, edges):
    label = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    vertices = list(range(60))
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(40)] + [(i, i + 1) for i in range(40, 58)]
    found = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id long"),
        spark.createDataFrame(edges + [(3, 999), (None, 3)], "src long, dst long"),
    )
    assert {r.id: r.component for r in found.collect()} == brute_force(vertices, edges)


def test_empty_edges_and_round_limit(spark):
    assert component_labels(spark.createDataFrame([], "src long, dst long")).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)], "src long, dst long")
    with pytest.raises(ComponentsDidNotConverge):
        component_labels(chain, max_rounds=1)
