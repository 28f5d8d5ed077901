"""Suffix array construction by mergesort, comparing suffixes with polynomial prefix hashes.

A binary search over the prefix hashes finds the longest common prefix (LCP) of two suffixes, and
the next byte decides their order, so each comparison takes a logarithmic number of steps. The
sorted array is verified against the raw bytes and rebuilt with another base after a hash
collision, so the result is always exact.
"""

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np

from hazecast.llm.arrays import expand_counts, mix64, flag_run_starts, runs


class SuffixArray(NamedTuple):
    """Sorted suffix indices, and the LCP length in bytes of each suffix with its predecessor."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return a class ID per suffix, shared within a group when ``depth`` leading bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < depth)
        return class_ids


class _SuffixComparator:
    def __init__(self, suffixes: np.ndarray, lengths: np.ndarray, base: int):
        num_rows, self.depth = suffixes.shape
        hashes = np.zeros((num_rows, self.depth + 1), np.uint64)
        np.multiply(
            suffixes,
            np.cumprod(np.full(self.depth, base, np.uint64)),
            out=hashes[:, 1:],
        )
        self.hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()
        # Terminate each suffix with a sentinel that sorts before every byte.
        self.symbols = np.zeros(hashes.shape, np.int16)
        self.symbols[:, :-1] = suffixes
        self.symbols[np.arange(num_rows), lengths] = -1
        self.lengths = lengths.astype(np.int64)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, assuming no hash collisions."""
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        a, b = a * (self.depth + 1), b * (self.depth + 1)
        mismatched = np.flatnonzero(self.hashes[a + lcp] != self.hashes[b + lcp])
        a = a[mismatched]
        b = b[mismatched]
        limit = lcp[mismatched]
        low = 0
        for bit in reversed(range(self.depth.bit_length())):
            probe = np.minimum(low + (1 << bit), limit)
            low = np.where(self.hashes[a + probe] == self.hashes[b + probe], probe, low)
        lcp[mismatched] = low
        return lcp

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a negative value where ``a`` sorts first, positive where ``b`` does, else 0."""
        lcp = self.extension(a, b)
        return self.symbols[a, lcp] - self.symbols[b, lcp]

    def confirms(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and its ``lcp`` is exact."""
        differs = self.symbols[a] != self.symbols[b]
        next_a = self.symbols[a, lcp]
        next_b = self.symbols[b, lcp]
        has_collision = (differs & (np.arange(self.depth + 1) < lcp[:, None])).any()
        return not has_collision and ((next_a < next_b) | (next_a < 0)).all()


def _mergesort(comparator: _SuffixComparator, groups: np.ndarray) -> np.ndarray:
    """Sort the suffixes within each group using a bottom-up mergesort, vectorised across groups.

    Each merge uses binary search to find a suffix's rank in the other run.
    """
    order = np.argsort(groups, kind="stable")
    starts, sizes = runs(groups[order])
    group, offset = expand_counts(sizes)
    run_size = 1
    while (needs_merge := sizes[group] > run_size).any():
        group = group[needs_merge]
        offset = offset[needs_merge]
        suffix = order[starts[group] + offset]
        is_right = offset & run_size > 0
        other = (offset & -run_size) ^ run_size
        other_size = np.clip(sizes[group] - other, 0, run_size)
        other_start = starts[group] + other
        rank = np.zeros_like(offset)
        for bit in reversed(range(run_size.bit_length())):
            active = np.flatnonzero(rank + (1 << bit) <= other_size)
            probe = order[other_start[active] + rank[active] + (1 << bit) - 1]
            rank[
                active[comparator.compare(probe, suffix[active]) < is_right[active]]
            ] += (1 << bit)
        order[starts[group] + (offset & ~run_size) + rank] = suffix
        run_size *= 2
    return order


def sort_suffixes(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort by group, then by the first ``lengths`` bytes in each row of ``suffixes``.

    The first suffix of each group has an LCP length of -1.
    """
    for base in bases or (mix64(np.uint64([attempt]))[0] | 1 for attempt in count()):
        comparator = _SuffixComparator(suffixes, lengths, base)
        order = _mergesort(comparator, groups)
        non_first = np.flatnonzero(~flag_run_starts(groups[order]))
        a = order[non_first - 1]
        b = order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = comparator.extension(a, b)
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and comparator.confirms(a, b, lcp[non_first]):
            return SuffixArray(order, lcp)
    raise ValueError("Hashes collided under every base given.")
