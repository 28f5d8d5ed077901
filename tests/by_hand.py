"""Naive reference implementations used to validate the distributed numerical methods."""

from collections.abc import Callable, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from hazecast.schemas import FEATURES
from tests.support import run_sql


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"FROM ({sql}) ORDER BY time, city", data_dir).to_pandas()


def ridge(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the ridge intercept and coefficients, using least squares with one extra row per penalty."""
    sqrt_weights = (
        np.ones(len(x)) if sample_weights is None else np.sqrt(sample_weights)
    )
    design_matrix = np.column_stack([np.ones(len(x)), x]) * sqrt_weights[:, None]
    penalty_rows = np.eye(design_matrix.shape[1])[1:]
    targets = np.concatenate([y * sqrt_weights, np.zeros(len(penalty_rows))])
    return np.linalg.lstsq(np.vstack([design_matrix, penalty_rows]), targets)[0]


def expected_forest_output(
    nodes: pd.DataFrame, x: np.ndarray, known_features: Sequence[str] = FEATURES
) -> np.ndarray:
    """Return the forest prediction, using a cover-weighted average at splits on unknown features."""
    nodes_by_id = {(node.tree_id, node.node): node for node in nodes.itertuples()}

    def evaluate_node(node):
        if node.left_node < 0:
            return node.node_value
        left = nodes_by_id[node.tree_id, node.left_node]
        right = nodes_by_id[node.tree_id, node.right_node]
        if node.feature in known_features:
            goes_left = x[:, FEATURES.index(node.feature)] <= node.threshold
            return np.where(goes_left, evaluate_node(left), evaluate_node(right))
        return (
            left.cover * evaluate_node(left) + right.cover * evaluate_node(right)
        ) / node.cover

    roots = [node for node in nodes_by_id.values() if node.node == 0]
    return sum(map(evaluate_node, roots), np.zeros(len(x))) / len(roots)


def shapley_values(
    value_fn: Callable[[frozenset], np.ndarray], players: Sequence[str]
) -> dict:
    """Return each player's weighted mean marginal contribution over all coalitions of the others."""
    num_players = len(players)
    coalitions = [
        frozenset(coalition)
        for size in range(num_players + 1)
        for coalition in combinations(players, size)
    ]
    values = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (values[coalition | {player}] - values[coalition])
            / (num_players * comb(num_players - 1, len(coalition)))
            for coalition in coalitions
            if player not in coalition
        )
        for player in players
    }


def interventional_shapley_values(
    nodes: pd.DataFrame, row: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values against a background dataset by summing per-leaf contributions.

    A leaf is reached if the coalition includes every feature whose splits only ``row`` satisfies
    and none whose splits only the background row satisfies. This game has a closed-form solution.
    """
    nodes_by_id = {(node.tree_id, node.node): node for node in nodes.itertuples()}
    samples = np.vstack([row, background])
    values = np.zeros(len(FEATURES))
    binomials = np.array(
        [[comb(a + b, a) for b in range(len(row) + 1)] for a in range(len(row) + 1)]
    )

    def visit(node, path_mask):
        if node.left_node < 0:
            required = path_mask[0] & ~path_mask[1:]
            excluded = ~path_mask[0] & path_mask[1:]
            a, b = required.sum(axis=1), excluded.sum(axis=1)
            contribution = (
                node.node_value
                * (path_mask[0] | path_mask[1:]).all(axis=1)
                / binomials[a, b]
            )
            values[:] += (contribution / np.maximum(a, 1)) @ required - (
                contribution / np.maximum(b, 1)
            ) @ excluded
            return
        feature_index = FEATURES.index(node.feature)
        for child_id, is_left in ((node.left_node, True), (node.right_node, False)):
            child_mask = path_mask.copy()
            child_mask[:, feature_index] &= (
                samples[:, feature_index] <= node.threshold
            ) == is_left
            visit(nodes_by_id[node.tree_id, child_id], child_mask)

    roots = [node for node in nodes_by_id.values() if node.node == 0]
    for root in roots:
        visit(root, np.ones(samples.shape, bool))
    return values / len(roots) / len(background)
