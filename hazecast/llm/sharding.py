"""Deterministic shuffling into evenly sized shards using a keyed Feistel permutation.

Row number ``i`` of ``n`` maps to position ``p(i)``, and positions are assigned to shards
round-robin. The permutation is computed rather than stored, so a data loader that knows ``n`` and
the seed can map any row to its slot, or any slot to its row, without reading an index.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct, to_json, xxhash64

from hazecast.llm.arrays import mix64
from hazecast.llm.columns import unique_column_name
from hazecast.llm.numbering import add_row_numbers


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1`` (Black and Rogaway 2002).

    The Feistel network permutes the integers below the next power of four. Out-of-range results
    are re-encrypted (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0
    rounds: int = 6

    def forward(self, row_numbers: ArrayLike) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._network(self._keys()))

    def backward(self, positions: ArrayLike) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._network(self._keys()[::-1]))

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.uint64([self.seed % 2**64]))
            + np.arange(self.rounds, dtype=np.uint64)
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1

        def encrypt(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            # With the halves swapped back, the same network with reversed keys is the inverse.
            return (right << half_bits) | left

        return encrypt

    def _walk(
        self, values: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.atleast_1d(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} can be permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number`` (by ``order_by``), its shuffled ``position``, ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. Null keys
    sort first. Ties are broken by a hash of the whole row and duplicate rows each get a slot, so
    the result is independent of input partitioning. Text content gets no special handling.
    With fewer rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hash_col = unique_column_name(df, "content")
    hashed_df = df.withColumn(hash_col, xxhash64(to_json(struct("*"))))
    numbered_df, row_count = add_row_numbers(
        hashed_df, [*order_by, hash_col], "row_number"
    )
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return (
        numbered_df.drop(hash_col)
        .withColumn("position", permute_udf("row_number"))
        .withColumns(
            {
                "shard": expr(f"int(position % {num_shards})"),
                "slot": expr(f"position div {num_shards}"),
            }
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks. Reading its files in name order preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
