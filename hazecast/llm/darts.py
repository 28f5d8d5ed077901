"""Weighted word shingles and their DartMinHash signatures (Christiani 2020).

Each shingle defines a region whose width is its weight and whose vertical axis is rank. Darts are
points of a unit-rate Poisson process over all possible regions, placed deterministically by hashing.
The lowest-ranked dart that hits either of two texts hits both with probability equal to their
weighted Jaccard similarity. Each dart also hashes to one signature slot, which keeps the minimum
rank, so k slots cost about n + k log k darts rather than n times k hashes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm import arrays
from hazecast.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    mix64,
    flag_run_starts,
    runs,
)

# Functions that map a shingle's count to its weight. Weights are multiples of 1/64, so that their
# sums are exact in any order.
WEIGHTINGS = {
    "binary": np.ones_like,
    "log": lambda counts: np.round(64 + 64 * np.log10(counts)) / 64,
    "count": lambda counts: counts,
}

# Inverse CDF sampling of Poisson(1): a cell whose hash exceeds n of these thresholds gets n darts.
_POISSON_CDF_THRESHOLDS = np.uint64(
    np.cumsum([2**64 / math.e / math.factorial(n) for n in range(12)])
)

_MATRIX_CELLS = 1 << 21


class ShingleBags(NamedTuple):
    """The distinct shingles of each text, as parallel arrays of text index, hash and weight."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights)


def shingle(texts: pa.Array, size: int, weighting: str) -> ShingleBags:
    """Split each text into shingles of ``size`` lower-cased words. A shorter text is one shingle."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    *spans, word_counts = arrays.find_marked_runs(
        (data != 32) & ((data < 9) | (data > 13)), offsets
    )
    word_doc_idx = np.repeat(np.arange(len(texts)), word_counts)
    word_hashes = arrays.hash_spans(data, *spans)
    # Zero-pad after each text's words so that a short text still fills one shingle.
    padded = np.zeros(len(word_hashes) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + size * word_doc_idx] = word_hashes
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for step in range(size):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + padded[step : step - size]
    doc_idx, position = expand_counts(np.maximum(word_counts - size + 1, 1))
    hashes = mix64(
        rolling_hashes[
            (np.cumsum(word_counts + size) - word_counts - size)[doc_idx] + position
        ]
    )
    for start, length in zip(*runs(doc_idx)):
        hashes[start : start + length].sort()
    starts, frequencies = runs(doc_idx, hashes)
    return ShingleBags(
        doc_idx[starts], hashes[starts], WEIGHTINGS[weighting](frequencies)
    )


def _generate_darts(cell_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate darts in unit-area cells, returning each dart's cell index and 64 random bits."""
    counts = np.zeros(len(cell_hashes), np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        counts += cell_hashes > threshold
    cell_idx, dart_idx = expand_counts(counts)
    return cell_idx, mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))


def compute_minhash_signatures(
    bags: ShingleBags, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return each bag's minimum dart rank per signature slot. Bags must be non-empty.

    A shingle's region is split into unit-width strips, and each strip into unit-height cells. Cells
    are processed from the lowest rank up, in batches sized from the bag's total weight, until every
    slot is filled. A dart is identified by its rank: its cell's level followed by 40 random bits.
    """
    shingle_idx, strip_offset = expand_counts(np.ceil(bags.weights).astype(np.int64))
    doc_idx = bags.owners[shingle_idx]
    widths = bags.weights[shingle_idx] - strip_offset
    strip_hashes = mix64(
        (bags.shingles[shingle_idx] ^ mix64(np.uint64([seed])))
        + strip_offset.view(np.uint64)
    )
    batch_sizes = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / bags.totals()
    ).astype(np.int64)

    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(batch_sizes), num_hashes), unset)
    iteration = 0
    while len(strip_hashes):
        strip_idx, level = expand_counts(batch_sizes[doc_idx])
        level = (level + iteration * batch_sizes[doc_idx[strip_idx]]).view(np.uint64)
        cell_idx, darts = _generate_darts(
            mix64(strip_hashes[strip_idx] + level * GOLDEN_RATIO_64)
        )
        strip_idx = strip_idx[cell_idx]
        ranks = level[cell_idx] << 40 | darts >> 24
        partial_idx = np.flatnonzero(widths[strip_idx] < 1)
        ranks[
            partial_idx[
                mix64(darts[partial_idx]) >= 2.0**64 * widths[strip_idx[partial_idx]]
            ]
        ] = unset
        slot = ((darts & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
        np.minimum.at(signatures.ravel(), doc_idx[strip_idx] * num_hashes + slot, ranks)
        unfinished = (signatures == unset).any(axis=1)[doc_idx]
        strip_hashes = strip_hashes[unfinished]
        doc_idx = doc_idx[unfinished]
        widths = widths[unfinished]
        iteration += 1
    return signatures


def compute_weighted_jaccard(bags: ShingleBags, num_left: int) -> np.ndarray:
    """Return the exact weighted Jaccard similarities between the first ``num_left`` bags and the rest.

    Each shingle's weight is decomposed into layers, one per distinct weight it has across the bags.
    The minimum of two weights is then the sum of their shared layers, so all intersections can be
    computed as a matrix product.
    """
    totals = bags.totals()
    is_left = bags.owners < num_left
    order = np.lexsort((bags.weights, bags.shingles))
    starts, lengths = runs(bags.shingles[order])
    left_counts = np.add.reduceat(is_left[order], starts, dtype=np.int64)
    order = order[np.repeat((left_counts > 0) & (left_counts < lengths), lengths)]
    doc_idx, shingles, weights = (field[order] for field in bags)

    is_new_shingle = flag_run_starts(shingles)
    is_new_layer = flag_run_starts(shingles, weights)
    layer_weights = np.where(is_new_shingle, weights, np.diff(weights, prepend=0))[
        is_new_layer
    ]
    last_layer = np.cumsum(is_new_layer) - 1
    first_layer = np.maximum.accumulate(np.where(is_new_shingle, last_layer, 0))
    entry_idx, offset = expand_counts(last_layer - first_layer + 1)
    doc_idx = doc_idx[entry_idx]
    layers = first_layer[entry_idx] + offset

    intersections = np.zeros((num_left, len(totals) - num_left))
    stride = max(1, _MATRIX_CELLS // len(totals))
    for start in range(0, len(layer_weights), stride):
        chunk_weights = layer_weights[start : start + stride]
        in_chunk = layers // stride == start // stride
        indicators = np.zeros((len(totals), len(chunk_weights)))
        indicators[doc_idx[in_chunk], layers[in_chunk] - start] = 1
        intersections += (indicators[:num_left] * chunk_weights) @ indicators[
            num_left:
        ].T
    return intersections / (totals[:num_left, None] + totals[num_left:] - intersections)
