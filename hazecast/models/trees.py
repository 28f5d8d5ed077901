"""Regression tree ensembles stored as a table of nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from hazecast.errors import FeatureMismatch, ModelUnavailable
from hazecast.functions.matrices import apply_scalar_udf
from hazecast.models.base import Regressor
from hazecast.models.routing import route_rows, take_unchecked, pack_row_bitsets
from hazecast.schemas import FEATURES, MODEL_TREES_SCHEMA
from hazecast.sources.files import Folder
from hazecast.sources.tables import read_parquet

# Broadcasting a model costs 48 bytes per node. This limit allows 500 full trees of depth 12.
MAX_NODES = 4_100_000

# Packed node layout, from the least significant bit: column offset, threshold rank, left child.
_RANK_BIT, _CHILD_BIT = 20, 41

# Sized so that a chunk and its working arrays fit in the CPU cache.
_CHUNK_ROWS = 5_000

# Bitset routing processes this many trees at once. Each distinct threshold needs its own bitset,
# so it is only worthwhile when the trees have few thresholds or share them.
_TREE_BATCH_SIZE = 16
_MAX_THRESHOLDS_PER_TREE = 64


class FlatTrees(NamedTuple):
    """All nodes in parallel arrays. Both children of a leaf point to the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int


class PackedTrees(NamedTuple):
    """Trees bit-packed as one integer per node, so each traversal step takes two lookups.

    Values are replaced by their rank among their feature's ``thresholds``. Each node stores the
    complement of its threshold rank in the bits just below its left child index, and siblings are
    adjacent. Adding a higher rank therefore carries into that index and selects the right child.
    """

    tree_count: int
    depth: int
    chunk_rows: int
    thresholds: list[np.ndarray]
    nodes: np.ndarray
    value: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(matrix))
        ranks = np.zeros((len(self.thresholds), self.chunk_rows), np.int64)
        for start in range(0, len(matrix), self.chunk_rows):
            chunk, chunk_totals = (
                array[start : start + self.chunk_rows] for array in (matrix, totals)
            )
            row_indices = np.arange(len(chunk))
            for feature_ranks, thresholds, values in zip(
                ranks, self.thresholds, chunk.T
            ):
                feature_ranks[row_indices] = (
                    np.where(np.isnan(values), 0, thresholds.searchsorted(values))
                    << _RANK_BIT
                )
            for level, node_indices in self._head_starts(chunk):
                for _ in range(level, self.depth):
                    packed_nodes = take_unchecked(self.nodes, node_indices)
                    rank_indices = packed_nodes & (2**_RANK_BIT - 1)
                    rank_indices += row_indices
                    node_indices = take_unchecked(ranks.ravel(), rank_indices)
                    node_indices += packed_nodes
                    node_indices >>= _CHILD_BIT
                chunk_totals += take_unchecked(self.value, node_indices)
        return totals / self.tree_count

    def _head_starts(self, chunk: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
        """For each tree, yield the level reached by bitset routing and the rows' node indices."""
        threshold_counts = np.array([len(thresholds) for thresholds in self.thresholds])
        if threshold_counts.sum() > _MAX_THRESHOLDS_PER_TREE * self.tree_count:
            yield from ((0, root) for root in range(self.tree_count))
            return
        # Each feature gets an empty sentinel bitset after its last threshold, used by leaf nodes.
        right_masks = np.concatenate(
            [
                pack_row_bitsets(values > np.append(thresholds, np.inf)[:, None])
                for thresholds, values in zip(
                    self.thresholds, np.ascontiguousarray(chunk.T)
                )
            ]
        )
        offsets = np.cumsum(threshold_counts + 1) - (threshold_counts + 1)

        def get_splits(node_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            packed_nodes = self.nodes.take(node_indices)
            feature = (packed_nodes & (2**_RANK_BIT - 1)) // self.chunk_rows
            rank = np.minimum(
                (~packed_nodes & (2**_CHILD_BIT - 1)) >> _RANK_BIT,
                threshold_counts[feature],
            )
            return packed_nodes >> _CHILD_BIT, right_masks.take(
                offsets[feature] + rank, axis=0
            )

        roots = np.arange(self.tree_count)
        for start in roots[::_TREE_BATCH_SIZE]:
            level, nodes_by_tree = route_rows(
                roots[start:][:_TREE_BATCH_SIZE], get_splits, len(chunk), self.depth
            )
            yield from ((level, node_indices) for node_indices in nodes_by_tree)


class TreeEnsemble(Regressor):
    """A regressor that averages leaf values across trees. Values equal to a threshold go left.

    Rows are scored in Arrow batches. As nested CASE expressions, even twenty small trees generate
    a method too long for the JVM to compile, and run several times slower.
    """

    kind = "trees"

    def __init__(self, nodes: DataFrame, features: Sequence[str] = FEATURES):
        self.nodes = nodes.select(*MODEL_TREES_SCHEMA.names)
        self.features = tuple(features)
        node_count = self.nodes.count()
        if not 0 < node_count <= MAX_NODES:
            raise ModelUnavailable(
                f"A tree model needs 1 to {MAX_NODES} nodes, not {node_count}."
            )
        self.flat = _flatten_trees(self.nodes.toArrow().to_pandas(), self.features)

    def prediction(self) -> Column:
        return apply_scalar_udf(
            _pack_trees(self.flat, len(self.features)).predict, self.features
        )

    def write(self, directory: Folder) -> None:
        self.nodes.write.parquet(directory.child("trees"))

    @classmethod
    def read(cls, directory: Folder, features: tuple[str, ...]) -> TreeEnsemble:
        return cls(
            read_parquet(directory.spark, directory.child("trees"), MODEL_TREES_SCHEMA),
            features,
        )


def _pack_trees(trees: FlatTrees, feature_count: int) -> PackedTrees:
    is_split = trees.children[:, 0] != np.arange(len(trees.value))
    levels = [trees.roots]
    for _ in range(trees.depth):
        levels.append(trees.children[levels[-1][is_split[levels[-1]]]].ravel())
    bfs_order = np.concatenate(levels)
    chunk_rows = min(_CHUNK_ROWS, 2**_RANK_BIT // feature_count)
    nodes = (
        np.argsort(bfs_order)[trees.children[:, 0]] << _CHILD_BIT
        | trees.feature * chunk_rows
    )
    thresholds = []
    for feature in range(feature_count):
        feature_mask = is_split & (trees.feature == feature)
        unique_thresholds, ranks = np.unique(
            trees.threshold[feature_mask], return_inverse=True
        )
        nodes[feature_mask] |= (2 ** (_CHILD_BIT - _RANK_BIT) - 1 - ranks) << _RANK_BIT
        thresholds.append(unique_thresholds)
    sizes = len(trees.roots), trees.depth, chunk_rows
    return PackedTrees(*sizes, thresholds, nodes[bfs_order], trees.value[bfs_order])


def _flatten_trees(nodes: pd.DataFrame, features: tuple[str, ...]) -> FlatTrees:
    nodes = nodes.sort_values(["tree_id", "node"], ignore_index=True)
    is_leaf = nodes["left_node"].to_numpy() < 0
    feature_indices = np.where(
        is_leaf, 0, pd.Index(features).get_indexer(nodes["feature"])
    )
    if unknown_features := set(nodes["feature"][feature_indices < 0]):
        raise FeatureMismatch(
            f"The trees split on unknown features: {sorted(unknown_features)}"
        )

    def build_index(column: str) -> pd.MultiIndex:
        return pd.MultiIndex.from_frame(nodes[["tree_id", column]])

    node_index = build_index("node")
    child_indices = [
        node_index.get_indexer(build_index(side))
        for side in ("left_node", "right_node")
    ]
    children = np.column_stack(
        [np.where(is_leaf, nodes.index, indices) for indices in child_indices]
    )
    roots = np.flatnonzero(nodes["node"] == 0)
    referenced_nodes = np.sort(np.concatenate([roots, children[~is_leaf].ravel()]))
    if not np.array_equal(referenced_nodes, nodes.index):
        raise ModelUnavailable("The saved nodes do not form trees.")

    depth, frontier = 0, roots
    while len(frontier := children[frontier[~is_leaf[frontier]]].ravel()):
        depth += 1
    threshold, value, cover = (
        nodes[name].to_numpy(float) for name in ("threshold", "node_value", "cover")
    )
    return FlatTrees(roots, feature_indices, threshold, children, value, cover, depth)
