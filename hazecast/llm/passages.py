"""Remove passages that already occur in an earlier document, using a distributed suffix array.

Each window of ``length`` bytes is anchored at its minimizer: the short seed within it that has the
smallest hash. Equal windows have their anchors at the same offset, so only the suffixes at anchors,
about one in fourteen, need sorting, and they can be partitioned by seed.

Documents are hash-partitioned once into blocks of a few megabytes, which then make two shuffle
round trips to an equal number of buckets:

1. Blocks send their seeds, and buckets return those that occur in more than one document.
2. Blocks send the context around those anchors. Buckets sort the forward and backward suffixes at
   the anchors and return how far each one matches an earlier document.

Blocks deduplicate fragments before sending them. To avoid skew, the windows of a seed that is too
frequent for one bucket are sent individually, partitioned by the hash of the whole window.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from hazecast.llm import arrays
from hazecast.llm.parcels import PackedRecordLayout
from hazecast.llm.suffixes import sort_suffixes
from hazecast.session import repartition_across_cores

_SEED_BYTES = 24
_LEAST_BLOCK_BYTES = 1 << 16
_WINDOWS_AT_ONCE = 1 << 15
_FRAGMENTS_AT_ONCE = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)

# Within these bounds, blocks are sized to hold about _TEXT_PER_PARCEL bytes of text per bucket.
_USUAL_BLOCK_BYTES = 4 << 20
_MOST_BLOCK_BYTES = 16 << 20
_TEXT_PER_PARCEL = 4096

_SEED_COUNTS = PackedRecordLayout(tag="u4", count="u4", in_several="?")
_REPEATED_SEEDS = PackedRecordLayout(tag="u4", hot="?")
_VERDICTS = PackedRecordLayout(ticket="i4", back="u1", ahead="u1")


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes, assigning codes in order of first appearance."""
    rows = arrays.to_binary_array(matrix, np.full(len(matrix), matrix.shape[1]))
    return rows.dictionary_encode().indices.to_numpy()


def _isin(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Test non-negative ``keys`` for membership in ``lookup_keys``; a low-memory ``np.isin``."""
    lookup_keys = np.sort(np.append(lookup_keys, -1))
    return lookup_keys[np.searchsorted(lookup_keys, keys, "right") - 1] == keys


def _delta_encode(notes: np.ndarray) -> bytes:
    """Delta-encode and compress integer triples. Most deltas are small and take a byte or two."""
    return zlib.compress(np.diff(notes, axis=0, prepend=0).astype("i4").tobytes(), 1)


def _delta_decode(encoded: pa.ChunkedArray) -> np.ndarray:
    buffers = [b"", *map(zlib.decompress, encoded.drop_null().to_pylist())]
    deltas = (np.frombuffer(buffer, "i4").reshape(-1, 3) for buffer in buffers)
    return np.vstack([rows.cumsum(axis=0, dtype="i4") for rows in deltas])


class _Fragments(NamedTuple):
    """Runs of windows sharing an anchor, spanning ``back`` bytes before it and ``ahead`` from it."""

    anchor: np.ndarray
    back: np.ndarray
    ahead: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Self:
        return self._make(field[selection] for field in self)


class _Block:
    """The documents of one block, concatenated in the same deterministic order in every stage."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        self.number = docs["block"][0].as_py()
        self.data, self.offsets = arrays.flatten_bytes(self.docs["content"])
        self.octets = arrays.octets(self.data)

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def hashes(self, positions: np.ndarray | slice, size: int) -> np.ndarray:
        """Hash the ``size`` bytes starting at each position."""
        hashes = np.uint64(0)
        for offset in range(0, size, 8):
            hashes = (
                hashes
                ^ self.octets[offset:][positions]
                & arrays.LOW_BYTE_MASKS[min(size - offset, 8)]
            )
            hashes *= arrays.GOLDEN_RATIO_64
            hashes ^= hashes >> 29
        return hashes

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes covered by any of the spans."""
        order = np.argsort(starts)
        max_ends = np.maximum.accumulate(np.append(0, ends[order]))
        edges = np.column_stack(
            [np.maximum(starts[order], max_ends[:-1]), max_ends[1:]]
        )
        lengths = np.diff(edges.ravel(), prepend=0, append=len(self.data))
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def fragments(self, length: int, seed: int) -> _Fragments:
        ends = self.offsets[1:]
        has_window = ~self.covered(
            np.maximum(self.offsets[:-1], ends - length + 1), ends
        )
        batches = [np.empty((3, 0), np.int32)]
        seeds_per_window = length - seed + 1
        for batch_start in range(0, len(self.data) - length + 1, _WINDOWS_AT_ONCE):
            batch_end = min(batch_start + _WINDOWS_AT_ONCE, len(self.data) - length + 1)
            minimizers = (
                self.hashes(slice(batch_start, batch_end + seeds_per_window - 1), seed)
                & ~_POSITION
            )
            minimizers |= np.arange(len(minimizers), dtype=np.uint64)
            span = 1
            while step := min(span, seeds_per_window - span):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            windows = np.flatnonzero(has_window[batch_start:batch_end])
            anchors = (minimizers[windows] & _POSITION).view(np.int64)
            starts, counts = arrays.runs(anchors)
            back = anchors[starts] - windows[starts]
            fields = batch_start + anchors[starts], back, length - back + counts - 1
            batches.append(np.stack(fields, dtype=np.int32))
        return _Fragments(*np.concatenate(batches, axis=1))


@dataclass(frozen=True)
class _RepeatSearch:
    """The five deduplication stages, which alternate between blocks and buckets."""

    length: int
    buckets: int
    hot_count: int

    @property
    def seed(self) -> int:
        return min(_SEED_BYTES, self.length // 2)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.seed

    @property
    def contexts(self) -> PackedRecordLayout:
        context_dtype = f"({self.reach + self.length},)u1"
        return PackedRecordLayout(
            doc_id="i8", ticket="i4", back="u1", ahead="u1", context=context_dtype
        )

    def count_seeds(self, docs: pa.Table) -> pa.Table:
        block = _Block(docs)
        anchors = block.fragments(self.length, self.seed).anchor
        keys = self._keys(block, anchors, self.seed)
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = block.doc_ids(anchors)[order]
        starts, counts = arrays.runs(keys)
        in_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        return _SEED_COUNTS.pack(
            block.number, keys[starts] >> 32, keys[starts], counts, in_multiple_docs
        )

    def find_repeated_seeds(self, packed: pa.Table) -> pa.Table:
        senders, tags, counts, in_multiple_docs = _SEED_COUNTS.unpack(packed)
        _, seed_ids = np.unique(tags, return_inverse=True)
        totals = np.bincount(seed_ids, counts)[seed_ids]
        is_repeated = np.bincount(seed_ids, 1 + in_multiple_docs)[seed_ids] > 1
        responses = (
            senders[is_repeated],
            tags[is_repeated],
            totals[is_repeated] > self.hot_count,
        )
        return _REPEATED_SEEDS.pack(packed["target"][0].as_py(), *responses)

    def send_contexts(self, docs: pa.Table, repeated_seeds: pa.Table) -> pa.Table:
        """Emit packed contexts, plus span metadata that is passed through and back to this block.

        Each entry in ``notes`` is a request id (``ticket``) and a span, which is later extended by
        the match result for that request.
        """
        block = _Block(docs)
        buckets, tags, hot = _REPEATED_SEEDS.unpack(repeated_seeds)
        repeated_keys = buckets << 32 | tags
        fragments = block.fragments(self.length, self.seed)
        keys = self._keys(block, fragments.anchor, self.seed)
        is_hot = _isin(keys, repeated_keys[hot])
        non_hot_indices = np.flatnonzero(_isin(keys, repeated_keys[~hot]))
        batches = (
            (fragments.take(indices), keys[indices])
            for indices in np.array_split(
                non_hot_indices, 1 + len(non_hot_indices) // _FRAGMENTS_AT_ONCE
            )
        )
        tables, next_request_id = [], 0
        for batch in chain(
            batches, self._single_windows(block, fragments.take(is_hot))
        ):
            packed, encoded_spans, next_request_id = self._send_distinct(
                block, *batch, next_request_id
            )
            metadata = {
                "target": [block.number],
                "sender": [block.number],
                "notes": [encoded_spans],
            }
            tables += [packed, pa.table(metadata)]
        return pa.concat_tables(tables, promote_options="default")

    def judge_contexts(self, packed: pa.Table) -> pa.Table:
        """Emit a match for each fragment that repeats an earlier document; pass ``notes`` through.

        Equal windows have equal seeds, so a large bucket is split by seed and sorted in batches.
        """
        senders, doc_ids, request_ids, back, ahead, contexts = self.contexts.unpack(
            packed
        )
        seeds = _factorize_rows(contexts[:, self.reach : self.length])
        extents = np.zeros((2, len(seeds)), np.uint8)
        num_batches = 1 + len(seeds) // _FRAGMENTS_AT_ONCE
        for batch_id in range(num_batches):
            indices = np.flatnonzero(seeds % num_batches == batch_id)
            fields = (
                field[indices] for field in (doc_ids, seeds, back, ahead, contexts)
            )
            extents[:, indices] = self._repeated_stretch(*fields)
        matches = (field[extents[1] > 0] for field in (senders, request_ids, *extents))
        packed_matches = _VERDICTS.pack(packed["target"][0].as_py(), *matches)
        metadata = packed.select(["target", "sender", "notes"]).drop_null()
        return pa.concat_tables([packed_matches, metadata], promote_options="default")

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        block = _Block(docs)
        span_request_ids, starts, ends = _delta_decode(matches["notes"]).T
        _, request_ids, back, ahead = _VERDICTS.unpack(matches)
        # The last entry is for spans with request id -1, which were resolved within the block.
        extents = np.zeros((2, span_request_ids.max(initial=0) + 2), np.uint8)
        extents[:, request_ids] = back, ahead
        starts, ends = (
            starts - extents[0, span_request_ids],
            ends + extents[1, span_request_ids],
        )
        is_removed = block.covered(starts[starts < ends], ends[starts < ends])

        starts, ends, counts = arrays.find_marked_runs(is_removed, block.offsets)
        doc_idx, _ = arrays.expand_counts(counts)
        bounds = [
            (edge - block.offsets[doc_idx]).astype(np.int32) for edge in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        sizes = np.diff(block.offsets)
        kept_sizes = sizes - np.bincount(doc_idx, ends - starts, len(sizes))
        result = {
            "doc_id": block.docs["doc_id"],
            "n_bytes": sizes,
            "removed": arrays.to_list_array(spans, counts),
            "kept": arrays.to_binary_array(block.data[~is_removed], kept_sizes),
        }
        return pa.table(result)

    def _repeated_stretch(
        self,
        doc_ids: np.ndarray,
        seeds: np.ndarray,
        back: np.ndarray,
        ahead: np.ndarray,
        contexts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far before and after its anchor each fragment matches an earlier document.

        Two windows that start ``offset`` bytes before their anchors are equal if the backward
        suffixes match on that many bytes and the forward suffixes match on the rest.
        """
        forward = sort_suffixes(contexts[:, self.reach :], ahead, seeds)
        backward = sort_suffixes(contexts[:, self.reach - 1 :: -1], back, seeds)
        match_back, match_ahead = np.zeros((2, len(seeds)), np.int64)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (back >= offset) & (ahead >= self.length - offset)
            )
            window_keys = forward.classes(
                self.length - offset
            ) << 32 | backward.classes(offset)
            candidates = candidates[np.argsort(window_keys[candidates])]
            starts, counts = arrays.runs(window_keys[candidates])
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids[candidates], starts), counts
            )
            duplicates = candidates[doc_ids[candidates] > min_doc_ids]
            match_back[duplicates] = offset
            match_ahead[duplicates] = np.maximum(
                match_ahead[duplicates], self.length - offset
            )
        return match_back, match_ahead

    def _keys(self, block: _Block, positions: np.ndarray, size: int) -> np.ndarray:
        """Build keys of bucket (high 32 bits) and tag (low 32). Collisions only cost extra work."""
        hashes = arrays.mix64(block.hashes(positions, size))
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _single_windows(
        self, block: _Block, fragments: _Fragments
    ) -> Iterator[tuple[_Fragments, np.ndarray]]:
        counts = fragments.back + fragments.ahead - self.length + 1
        for batch in arrays.slice_by_cost(counts, _FRAGMENTS_AT_ONCE):
            fragment_idx, offsets = arrays.expand_counts(counts[batch])
            starts = (fragments.anchor[batch] - fragments.back[batch])[
                fragment_idx
            ] + offsets
            windows = _Fragments(
                starts, np.zeros_like(starts), np.full_like(starts, self.length)
            )
            yield windows, self._keys(block, starts, self.length)

    def _send_distinct(
        self,
        block: _Block,
        fragments: _Fragments,
        keys: np.ndarray,
        first_request_id: int,
    ) -> tuple[pa.Table, bytes, int]:
        """Return packed first occurrences, span metadata for all fragments, and the next request id."""
        anchor, back, ahead = fragments
        offsets = np.arange(-self.reach, self.length, dtype=np.int16)
        padded = np.pad(block.data, (self.reach, self.length))
        contexts = sliding_window_view(padded, len(offsets))[anchor]
        bounds = np.column_stack([-back, ahead]).astype(np.int16)
        contexts *= (offsets >= bounds[:, :1]) & (offsets < bounds[:, 1:])
        codes = _factorize_rows(np.hstack([contexts, bounds.view(np.uint8)]))
        _, first_indices = np.unique(codes, return_index=True)

        doc_ids = block.doc_ids(anchor)
        request_ids = first_request_id + codes
        fields = (keys >> 32, doc_ids, request_ids, back, ahead, contexts)
        packed = self.contexts.pack(
            block.number, *(field[first_indices] for field in fields)
        )
        is_duplicate = doc_ids > doc_ids[first_indices][codes]
        resolved_mask = block.covered(
            (anchor - back)[is_duplicate], (anchor + ahead)[is_duplicate]
        )
        starts, ends, _ = arrays.find_marked_runs(resolved_mask, block.offsets)
        pending_spans = np.column_stack([request_ids, anchor, anchor])[~is_duplicate]
        spans = np.vstack(
            [pending_spans, np.column_stack([np.full_like(starts, -1), starts, ends])]
        )
        return packed, _delta_encode(spans), first_request_id + len(first_indices)


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    return repartition_across_cores(rows, key).groupBy(key)


def choose_block_bytes(total_bytes: int) -> int:
    """Return the block size for a corpus of ``total_bytes``: 4 MiB up to 4 GiB, at most 16 MiB.

    Every block writes to every bucket. With a fixed block size, packed rows would shrink as the
    corpus grows and a passage present in every block would overload its bucket, so the size grows
    with the square root of the corpus size. The cap limits memory use: the arrays for a fully
    duplicated block take 15 times its size.
    """
    return min(
        max(math.isqrt(total_bytes * _TEXT_PER_PARCEL), _USUAL_BLOCK_BYTES),
        _MOST_BLOCK_BYTES,
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int | None = None,
    hot_count: int = 50_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    The result is exact and has one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans as end-exclusive UTF-8 offsets, and the ``kept`` bytes, which may split a
    character. Substrings are matched against the original input and never span documents.

    Null text is treated as empty. Duplicates within a document are kept, as are those among rows
    with the same integer id. Null ids sort last. Other columns are ignored. Texts are never
    truncated and need a few times their size in memory. ``block_bytes`` and ``hot_count``, the
    frequency above which a seed is spread across buckets, affect task size but not the result.
    """
    if not 2 <= length <= 255:
        raise ValueError("The length must be between 2 and 255 bytes.")
    content = coalesce(col(text), lit("")).cast("binary")
    texts_df = docs.select(col(doc_id).cast("long"), content).toDF("doc_id", "content")
    total_bytes = (
        texts_df.agg(F.sum(F.length("content").cast("long") + length)).first()[0] or 0
    )
    block_bytes = block_bytes or choose_block_bytes(total_bytes)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(num_partitions, total_bytes // _LEAST_BLOCK_BYTES),
    )
    search = _RepeatSearch(length, num_blocks, hot_count)

    # Spark reuses this single shuffle of the texts for all three stages that read them.
    blocks = _repartition_and_group(
        texts_df.withColumn("block", pmod(xxhash64("doc_id", "content"), num_blocks)),
        "block",
    )
    seed_counts_df = blocks.applyInArrow(
        lambda block: search.count_seeds(block), _SEED_COUNTS.schema
    )
    repeated_seeds_df = _repartition_and_group(seed_counts_df, "target").applyInArrow(
        lambda bucket: search.find_repeated_seeds(bucket), _REPEATED_SEEDS.schema
    )
    contexts_df = blocks.cogroup(
        _repartition_and_group(repeated_seeds_df, "target")
    ).applyInArrow(
        lambda block, repeated_seeds: search.send_contexts(block, repeated_seeds),
        f"{search.contexts.schema}, notes binary",
    )
    matches_df = _repartition_and_group(contexts_df, "target").applyInArrow(
        lambda bucket: search.judge_contexts(bucket),
        f"{_VERDICTS.schema}, notes binary",
    )
    return blocks.cogroup(_repartition_and_group(matches_df, "target")).applyInArrow(
        lambda block, matches: search.cut(block, matches),
        "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary",
    )
