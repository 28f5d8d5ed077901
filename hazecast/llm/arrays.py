"""NumPy and Arrow helpers that run on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Process texts in slices of about this many bytes to keep temporary arrays small.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 512

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position in its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return (
        groups,
        np.arange(len(groups)) - (np.cumsum(counts, dtype=np.int64) - counts)[groups],
    )


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Flag the first entry and every entry that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(flag_run_starts(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array's raw bytes into Arrow binary values of the given sizes."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group consecutive values into lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts, dtype=np.int64)), values
    )


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost, excluding the last entry, is below ``budget``."""
    starts, lengths = runs((np.cumsum(costs, dtype=np.int64) - costs) // budget)
    return (slice(start, start + length) for start, length in zip(starts, lengths))


def iter_text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts by byte budget. A per-row overhead caps the rows per slice."""
    return slice_by_cost(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, budget
    )


def octets(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_marked_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and per-text counts of runs of True, split at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    ends = np.flatnonzero(mask & ~continues[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in 8-byte chunks. Spans must be non-empty."""
    lengths = ends - starts
    span_idx, chunk_idx = expand_counts((lengths + 7) >> 3)
    chunks = octets(data)[starts[span_idx] + 8 * chunk_idx]
    chunks &= LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * chunk_idx, 8)]
    chunks += chunk_idx.view(np.uint64) * GOLDEN_RATIO_64
    return np.add.reduceat(
        mix64(chunks), np.flatnonzero(chunk_idx == 0)
    ) + lengths.view(np.uint64)
