"""Compare connected components with a brute-force reference implementation."""

import random

import pytest

from tallyhouse.operators.components import connected_components


def brute_force_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def shuffled_chain():
    nodes = random.Random(1).sample(range(-100, 100), 200)
    return list(zip(nodes, nodes[1:]))


def sparse_graph_with_hub():
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    return edges + edges[:20] + [(5, 5)] + [(2**40, node) for node in range(1000, 1100)]


@pytest.mark.parametrize("graph", [shuffled_chain, sparse_graph_with_hub, list])
def test_nodes_map_to_minimum_id_in_component(spark, graph):
    components_df = connected_components(
        spark.createDataFrame(graph(), "a long, b long")
    )
    assert sorted(components_df.select("node", "root").collect()) == sorted(
        brute_force_components(graph()).items()
    )
