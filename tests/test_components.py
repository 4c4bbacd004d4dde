"""Tests that connected components match a brute-force reference implementation."""

import random
from unittest.mock import patch

import pytest

from roadtoll.operators import components
from roadtoll.operators.components import connected_components
from roadtoll.storage import create_small_df
from tests.compare import collect_sorted_rows


def brute_force_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


@pytest.mark.parametrize("chunk_edges", [25, 10_000])
def test_chain_star_self_loop_and_random_edges(spark, as_if_large, chunk_edges):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(-100, 200)]
    star = [(1_000, node) for node in range(1_001, 1_100)]
    random_edges = [
        (rng.randint(2_000, 2_200), rng.randint(2_000, 2_200)) for _ in range(100)
    ]
    edges = [*chain, *star, *random_edges, (5_000, 5_000), *chain[:5]]
    rng.shuffle(edges)
    result_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), chunk_edges
    )
    assert collect_sorted_rows(
        result_df, "node", "component", "size"
    ) == brute_force_components(edges)


def test_small_graph_is_partitioned_and_contracted(spark):
    edges = [(node, node + 1) for node in range(20)]
    with patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        result_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        )
    assert contract_spy.called
    assert collect_sorted_rows(
        result_df, "node", "component", "size"
    ) == brute_force_components(edges)
