"""Route a batch of rows through decision trees using bitsets, with one bit per row.

Each split processes 64 rows at a time, and nodes that no row reaches are skipped. This is much
cheaper than per-row lookups while few nodes are active, which is the case near the root and, for
similar rows, at most depths.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

# Above this many active nodes per tree, per-row traversal is cheaper.
_MAX_NODES = 40

# Each row's path is encoded in a 16-bit integer, one bit per level.
_MAX_LEVELS = 16


def take_unchecked(array: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Take elements at indices known to be valid. Wrapping costs half as much as bounds checks."""
    return array.take(indices, axis=0, mode="wrap")


def pack_row_bitsets(masks: np.ndarray) -> np.ndarray:
    """Pack each boolean row mask into a bitset, padded to whole 64-bit words."""
    packed = np.packbits(masks, axis=1)
    padding = np.zeros((len(packed), -packed.shape[1] % 8), np.uint8)
    return np.concatenate([packed, padding], axis=1).view(np.uint64)


def route_rows(
    roots: np.ndarray,
    get_splits: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    row_count: int,
    depth: int,
) -> tuple[int, list[np.ndarray]]:
    """Traverse up to ``depth`` levels; return the level reached and each row's node per tree.

    ``get_splits`` returns each node's left child and the bitset of all rows it would route right.
    The right child's index follows the left's. A leaf is its own left child, with an empty bitset.
    """
    nodes = roots
    tree_ids = np.arange(len(roots))
    paths = np.zeros(len(roots), np.intp)
    bitsets = pack_row_bitsets(np.ones((len(roots), row_count), bool))
    branch_bits = np.empty_like(bitsets)
    path_bytes = np.zeros((2, len(roots), 8 * bitsets.shape[1]), np.uint64)
    level = 0
    while level < min(depth, _MAX_LEVELS) and len(nodes) <= _MAX_NODES * len(roots):
        left_children, right_masks = get_splits(nodes)
        left, right = child_bitsets = np.empty((2, *bitsets.shape), np.uint64)
        np.bitwise_xor(bitsets, np.bitwise_and(bitsets, right_masks, right), left)
        for tree_bits, (start, end) in zip(
            branch_bits, pairwise(tree_ids.searchsorted(range(len(roots) + 1)))
        ):
            np.bitwise_or.reduce(right[start:end], axis=0, out=tree_bits)
        path_bytes[level // 8] |= _unpack_row_bitsets(branch_bits) << level % 8
        parent, side = np.bitwise_or.reduce(child_bitsets, axis=2).T.nonzero()
        bitsets = child_bitsets[side, parent]
        nodes = left_children[parent] + side
        tree_ids = tree_ids[parent]
        paths = paths[parent] | side << level
        level += 1

    nodes_by_tree = []
    node_by_path = np.empty(2**level, np.intp)
    for tree_id, (low, high) in enumerate(
        zip(*path_bytes.view(np.uint8)[:, :, :row_count])
    ):
        tree_mask = tree_ids == tree_id
        node_by_path[paths[tree_mask]] = nodes[tree_mask]
        nodes_by_tree.append(
            take_unchecked(
                node_by_path, high.astype(np.uint16) << 8 | low if level > 8 else low
            )
        )
    return level, nodes_by_tree


def _unpack_row_bitsets(bitsets: np.ndarray) -> np.ndarray:
    """Unpack bitsets to one byte per row, viewed as 64-bit words."""
    return np.unpackbits(bitsets.view(np.uint8), axis=1).view(np.uint64)
