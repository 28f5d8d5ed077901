"""Data skew handling: hot key detection and salted joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from hazecast.session import get_default_parallelism, materialize

SAFE_GROUP_SETTING = "spark.hazecast.safeGroupRows"
DEFAULT_SAFE_GROUP_ROWS = 100_000

# A group above this multiple of the safe size is hot, regardless of its share of the table.
ALWAYS_HOT_FACTOR = 20

# Split hot groups into chunks well below the safe size, so hash partitioning spreads them evenly.
PIECES_PER_SAFE_GROUP = 50

# Broadcast limit for rows of one or two longs, which take tens of megabytes per executor.
MAX_BROADCAST_IDS = 1_000_000


def get_safe_group_size(spark: SparkSession) -> int:
    """Return the largest group size, in rows, that is always safe to process in a single task."""
    return int(spark.conf.get(SAFE_GROUP_SETTING, str(DEFAULT_SAFE_GROUP_ROWS)))


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotGroups:
    """The groups of a table that are too large for a single task. Falsy if there are none.

    Groups are identified by a hash of their keys, which handles null keys and keeps the lookup
    table fixed-width. A collision only sends a regular group down the skew-handling path.

    ``groups`` and ``total`` are the overall group and row counts, ``sizes`` holds the hot groups'
    sizes, ``largest`` is their maximum, and ``piece_rows`` is the target chunk size for splitting.
    Use ``HotGroups(keys)`` to declare no skew when groups are small by construction.
    """

    keys: Sequence[str]
    groups: int = 0
    total: int = 0
    sizes: DataFrame | None = None
    largest: int = 0
    piece_rows: int = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], size: str = "count(*)"
    ) -> HotGroups:
        """Detect hot groups, computing group sizes in one pre-aggregated pass over the keys.

        A group is hot when it exceeds both the safe size and the average number of rows per core.
        ``size`` is a SQL aggregate that returns a group's row count or an upper bound on it.
        """
        spark = rows.sparkSession
        safe_size = get_safe_group_size(spark)
        sizes_df = rows.groupBy(_group_hash(keys).alias("_group")).agg(
            expr(f"{size} AS _size")
        )
        [(num_groups, max_size, total_rows)] = sizes_df.selectExpr(
            "count(*)", "nvl(max(_size), 0)", "nvl(sum(_size), 0)"
        ).collect()
        rows_per_core = total_rows // get_default_parallelism(spark)
        threshold = min(max(safe_size, rows_per_core), safe_size * ALWAYS_HOT_FACTOR)
        if max_size <= threshold:
            return cls(keys, num_groups, total_rows)
        hot_sizes_df = materialize(sizes_df.filter(col("_size") > threshold))
        if total_rows // threshold <= MAX_BROADCAST_IDS:
            hot_sizes_df = broadcast(hot_sizes_df)
        return cls(
            keys,
            num_groups,
            total_rows,
            hot_sizes_df,
            max_size,
            max(safe_size // PIECES_PER_SAFE_GROUP, 1),
        )

    def __bool__(self) -> bool:
        return self.sizes is not None

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in regular groups and those in hot groups."""
        return self._match(rows, "left_anti"), self._match(rows, "left_semi")

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for the row's group."""
        num_buckets = coalesce(ceil(col("_size") / self.piece_rows), lit(1))
        max_buckets = 4 * get_default_parallelism(rows.sparkSession)
        joined_df = self._match(rows, "left")
        return joined_df.withColumn(
            "_pieces", least(num_buckets, lit(max_buckets))
        ).drop("_size")

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_df = rows.withColumn("_group", _group_hash(self.keys))
        return hashed_df.join(self.sizes, "_group", how).drop("_group")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot: HotGroups,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key, salting only the hot keys.

    The join keys come from ``hot``; ``how`` is inner, left, left_semi or left_anti. The salt is a
    hash of ``salt_by`` and the input partition ID, so duplicate rows are also spread across tasks
    and a retried task assigns each row the same salt.
    """
    join_keys = list(hot.keys)
    if not hot:
        return df.join(lookup_df, join_keys, how)
    salt = pmod(xxhash64(spark_partition_id(), *salt_by), col("_pieces"))
    left_df = hot.with_pieces(df).withColumn("_salt", salt)
    right_df = hot.with_pieces(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _pieces - 1))")
    )
    return (
        left_df.drop("_pieces")
        .join(right_df.drop("_pieces"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
