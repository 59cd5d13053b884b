"""Tests for connected components (checked against a pure-Python search) and label propagation."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from askonce.operators.graph import connected_components, propagate_labels
from tests.model import shortest_path_lengths
from tests.support import to_multiset, make_dataframe

EDGE_SCHEMA = "source bigint, target bigint"


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-100, 200), 300)))
    edges += [(1500, leaf) for leaf in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    neighbours = build_adjacency(edges)
    roots = {
        node: min(shortest_path_lengths(node, neighbours.get)) for node in neighbours
    }
    result_df = connected_components(
        make_dataframe(spark, EDGE_SCHEMA, [*edges, (5000, 5000), (5001, None)])
    )
    assert to_multiset(result_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.usefixtures("no_broadcast")
def test_propagates_lowest_label_among_nearest_seeds(spark):
    edges = [*pairwise(range(7)), (3, 10), (20, 21)]
    edges_df = make_dataframe(
        spark, EDGE_SCHEMA, edges + [(target, source) for source, target in edges]
    )
    seeds_df = make_dataframe(
        spark, "node bigint, label int", [(0, 5), (6, 2), (30, 1)]
    )
    result_df = propagate_labels(edges_df, seeds_df).select("node", "hops", "label")
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 5), (1, 1, 5), (2, 2, 5), (3, 3, 2), (10, 4, 2)]
        + [(4, 2, 2), (5, 1, 2), (6, 1, 2), (30, 1, 1)]
    )
