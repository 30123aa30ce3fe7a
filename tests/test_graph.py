"""Test graph algorithms on long chains and large star graphs."""

import random
from itertools import pairwise

from newsloom.operators.graph import connected_components, find_roots
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def test_finds_roots_and_depths_in_long_chain(spark):
    parents_df = create_df(
        spark,
        "node int, parent int",
        [(n, n - 1) for n in range(1, 200)] + [(500, 400)],
    )
    expected = [(n, 0, n) for n in range(1, 200)] + [(500, 400, 1)]
    assert_same_rows(collect_sorted_rows(find_roots(parents_df)), expected)


def test_finds_connected_components_in_shuffled_chain_and_star(spark):
    chain_nodes = random.Random(5).sample(range(-20, 60), 80)
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain_nodes), *star_edges, *star_edges, (2000, 2000)],
    )
    expected = [(node, -20) for node in chain_nodes] + [
        (node, 100) for node in [*range(100, 400), 999]
    ]
    assert_same_rows(collect_sorted_rows(connected_components(edges_df)), expected)
