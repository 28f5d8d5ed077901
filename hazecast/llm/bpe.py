"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken.

Each step merges the leftmost pair with the lowest rank. A segment tree over a piece's byte
positions keeps that pair at its root, and each merge updates three leaves. Encoding an n-byte
piece therefore takes O(n log n), compared with O(n^2) for rescanning after every merge.

Leaf ``i`` stores ``rank * size + i`` for the token pair starting at byte ``i``, and each internal
node stores the minimum of its children. ``next_pos`` and ``prev_pos`` form a doubly linked list
of the current tokens.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from hazecast.llm.arrays import (
    expand_counts,
    flatten_bytes,
    slice_by_cost,
    iter_text_slices,
    to_list_array,
)
from hazecast.llm.columns import text_or_empty, with_struct_fields
from hazecast.llm.shipping import broadcast_object
from hazecast.llm.vocabulary import Vocabulary

# Each distinct piece is merged once per batch of this many bytes of text.
_ROUND_BYTES = 4 << 20
_ROUND_IDS = 1 << 18

# Length buckets for vectorized merging, and the number of pieces merged per batch.
_WIDTHS = (8, 16, 32, 64)
_TREES = 4096

_NO_PAIR = 1 << 62


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    tree = [_NO_PAIR] * (2 * size + 2)

    def update_tree(start: int, rank: int | None) -> None:
        node = size + start
        min_key = _NO_PAIR if rank is None else rank * size + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    for start in range(size - 1):
        update_tree(start, get_rank(piece[start : start + 2]))
    while tree[1] != _NO_PAIR:
        start = tree[1] % size
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update_tree(right_start, None)
        update_tree(
            start, get_rank(piece[start : next_pos[end]]) if end < size else None
        )
        if start:
            update_tree(prev_pos[start], get_rank(piece[prev_pos[start] : end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class MergeTable:
    """Vectorized lookup from a pair of token ids to the merged token id.

    The result is -1 if the pair cannot be merged or either id is -1.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._ranks = np.array([*merges, (_NO_PAIR, -1)]).T.copy()
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


def merge_pieces(pieces: pa.Array, width: int, table: MergeTable) -> pa.ListArray:
    """Vectorized ``merge_piece`` for pieces of at most ``width`` bytes (a power of two).

    Each piece occupies ``2 * width`` entries in every array, starting at its ``base`` offset. Each
    iteration applies one merge to every piece that still has a mergeable pair.
    """
    data, offsets = flatten_bytes(pieces)
    piece_idx, pos = expand_counts(np.diff(offsets))
    ids = np.full((len(pieces), 2 * width), -1)
    ids[piece_idx, pos] = table.byte_ids[data]
    positions = np.tile(np.arange(2 * width), len(pieces))
    next_pos, prev_pos = positions + 1, positions - 1

    def make_key(start: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.where(rank < 0, _NO_PAIR, rank * width + start)

    tree = np.full(ids.shape, _NO_PAIR)
    tree[piece_idx, width + pos] = make_key(
        pos, table.join(ids[piece_idx, pos], ids[piece_idx, pos + 1])
    )
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    tree, flat_ids = tree.ravel(), ids.ravel()

    def update_tree(base: np.ndarray, start: np.ndarray, rank: np.ndarray) -> None:
        node = width + start
        min_key = make_key(start, rank)
        for _ in range(width.bit_length() - 1):
            flat_idx = base + node
            tree[flat_idx] = min_key
            min_key = np.minimum(min_key, tree[flat_idx ^ 1])
            node >>= 1
        tree[base + 1] = min_key

    base = 2 * width * np.arange(len(pieces))
    while len(base := base[tree[base + 1] != _NO_PAIR]):
        token, start = np.divmod(tree[base + 1], width)
        right_start = next_pos[base + start]
        end = next_pos[base + start] = next_pos[base + right_start]
        prev_pos[base + end] = start
        flat_ids[base + start], flat_ids[base + right_start] = token, -1
        update_tree(base, right_start, flat_ids[base + right_start])
        update_tree(base, start, table.join(token, flat_ids[base + end]))
        has_prev = start > 0
        prev_start = prev_pos[base + start][has_prev]
        update_tree(
            base[has_prev],
            prev_start,
            table.join(flat_ids[base[has_prev] + prev_start], token[has_prev]),
        )
    return to_list_array(ids[ids >= 0].astype(np.int32), (ids >= 0).sum(axis=1))


def _concat_rounds(batches: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """Concatenate and clear ``batches``, releasing memory to the OS as workers are long-lived."""
    combined = pa.chunked_array(batches, kind).combine_chunks()
    batches.clear()
    pa.default_memory_pool().release_unused()
    return combined


class Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batches = [
            self._encode_round(texts[span])
            for span in iter_text_slices(texts, _ROUND_BYTES)
        ]
        return _concat_rounds(batches, pa.list_(pa.int32()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        batches = [
            self._decode_round(id_lists[span])
            for span in slice_by_cost(lengths, _ROUND_IDS)
        ]
        return _concat_rounds(batches, pa.binary())

    def _decode_round(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        joined = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0)), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _encode_round(self, texts: pa.Array) -> pa.ListArray:
        text_pieces = [
            pa.array(self.vocabulary.split(text.as_py()), pa.binary()) for text in texts
        ]
        pieces = pa.concat_arrays(text_pieces).dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        text_offsets = np.cumsum([0, *map(len, text_pieces)])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, skipping merges for pieces in the vocabulary."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            vocab_ids < 0, np.searchsorted(_WIDTHS, pc.binary_length(pieces)), -1
        )
        encoded = [to_list_array(vocab_ids[buckets < 0], np.ones((buckets < 0).sum()))]
        for bucket, width in enumerate(_WIDTHS):
            short_pieces = pieces.filter(buckets == bucket)
            for start in range(0, len(short_pieces), _TREES):
                encoded.append(
                    merge_pieces(short_pieces.slice(start, _TREES), width, self._pairs)
                )
        long_pieces = pieces.filter(buckets == len(_WIDTHS)).to_pylist()
        merged = [merge_piece(piece, self.vocabulary.ranks) for piece in long_pieces]
        encoded.append(pa.array(merged, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    @cached_property
    def _pairs(self) -> MergeTable:
        return MergeTable(self.vocabulary.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.vocabulary.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncation or a shuffle.

    Null and empty texts produce no tokens. Special-token strings are encoded as ordinary text.
    Duplicate rows are each encoded. The fixed-size vocabulary is broadcast.
    """
    codec = broadcast_object(docs.sparkSession, Codec(vocabulary))

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts)

    # As a plain column, the ids would be recomputed for every Python UDF that reads them.
    return with_struct_fields(
        docs, struct(encode_udf(text_or_empty(text)).alias("token_ids"))
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column.

    The output is binary because a slice of token ids may end mid-character. It is null if the list
    is null or contains a null or out-of-vocabulary id.
    """
    codec = broadcast_object(rows.sparkSession, Codec(vocabulary))

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return rows.withColumn("decoded", decode_udf(token_ids))


def encode_and_decode(
    spark: SparkSession, vocabulary: Vocabulary, text: str = "text"
) -> Column:
    """Return a struct of a text's ``token_ids`` and their ``decoded`` bytes.

    Combines ``encode`` and ``decode`` in one UDF, so each task needs one Python worker, not two.
    """
    codec = broadcast_object(spark, Codec(vocabulary))

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    return round_trip_udf(text_or_empty(text))
