"""Tests for scoring with batched tree traversal."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from hazecast.models.trees import FlatTrees, _flatten_trees, _pack_trees
from hazecast.schemas import MODEL_TREES_SCHEMA

COLUMNS = ("a", "b", "c", "d", "e", "f", "unused")


def random_trees(
    num_trees: int, max_depth: int, thresholds: np.ndarray, split_prob: float
) -> FlatTrees:
    rng, nodes = np.random.default_rng(0), []
    for tree_id in range(num_trees):
        node_depths = [0]
        for node_id, depth in enumerate(node_depths):
            split = "", 0.0, -1, -1
            if depth < max_depth and (depth < 3 or rng.random() < split_prob):
                children = len(node_depths), len(node_depths) + 1
                split = COLUMNS[rng.integers(6)], rng.choice(thresholds), *children
                node_depths += [depth + 1] * 2
            nodes.append((tree_id, node_id, *split, rng.normal(), 1))
    return _flatten_trees(
        pd.DataFrame(nodes, columns=MODEL_TREES_SCHEMA.names), COLUMNS
    )


def naive_predict(trees: FlatTrees, features: np.ndarray) -> np.ndarray:
    row_idx = np.arange(len(features))
    totals = np.zeros(len(features))
    for node_idx in trees.roots:
        for _ in range(trees.depth):
            node_idx = trees.children[
                node_idx,
                1
                * (
                    features[row_idx, trees.feature[node_idx]]
                    > trees.threshold[node_idx]
                ),
            ]
        totals += trees.value[node_idx]
    return totals / len(trees.roots)


@pytest.mark.parametrize(
    ("depth", "distinct", "split_share"),
    [(0, 9, 1), (11, 9, 0.9), (20, 9, 0.55), (8, 999, 1)],
)
def test_packed_predictions_match_naive_traversal(depth, distinct, split_share):
    trees = random_trees(19, depth, np.linspace(-4, 4, distinct), split_share)
    values = [*np.arange(-5, 5, 0.5), np.nan, np.inf, -np.inf]
    features = np.random.default_rng(1).choice(values, (5_065, len(COLUMNS)))
    for num_rows in (0, 1, 64, len(features)):
        actual = _pack_trees(trees, len(COLUMNS)).predict(features[:num_rows])
        np.testing.assert_array_equal(actual, naive_predict(trees, features[:num_rows]))


def test_similar_rows_share_node_lookups():
    trees = random_trees(5, 10, np.arange(-4.0, 5), 1)
    features = np.random.default_rng(1).uniform(-0.9, 0.9, (5_000, len(COLUMNS)))
    packed = _pack_trees(trees, len(COLUMNS))
    nodes_spy = Mock(wraps=packed.nodes)
    actual = packed._replace(nodes=nodes_spy).predict(features)
    np.testing.assert_array_equal(actual, naive_predict(trees, features))
    assert sum(np.size(call.args[0]) for call in nodes_spy.take.call_args_list) < len(
        features
    )
