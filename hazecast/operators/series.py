"""Skew-aware window computations over many ordered series, exact for series of any length.

A regular series is one window partition, so chained operations cost one shuffle and one sort.
A hot series is range-partitioned, sorted, indexed and split into blocks of consecutive rows that
are processed in parallel. Cross-block context comes either from replicating the rows just before
a block or from a summary table with one row per block.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, monotonically_increasing_id

from hazecast.functions.trailing import TrailingExpr
from hazecast.operators.skew import HotGroups
from hazecast.session import get_default_parallelism, materialize

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# AQE sizes partitions by bytes, which would leave cores idle for tables in this range.
_SMALL_TABLE_ROWS_PER_CORE = range(1_000, 100_000)


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


@dataclass(frozen=True)
class _SinglePartitionSeries:
    """Series that each occupy a single partition of ``window``."""

    rows: DataFrame
    window: str

    def derive(self, columns: Mapping[str, str]) -> _SinglePartitionSeries:
        return replace(self, rows=_with_sql_columns(self.rows, columns))

    def positioned(self) -> _SinglePartitionSeries:
        return self.derive({"_at": f"row_number() OVER ({self.window})"})

    def trailing(self, columns: Mapping[str, TrailingExpr]) -> _SinglePartitionSeries:
        levels = zip_longest(
            *(column.stages for column in columns.values()), fillvalue={}
        )
        stages = [ChainMap(*level) for level in levels]
        part = self
        for stage in (*stages, {name: column.sql for name, column in columns.items()}):
            part = part.derive(
                {name: sql.format(w=self.window) for name, sql in stage.items()}
            )
        return part

    def neighbours(
        self, columns: Sequence[str], everywhere: Collection[str]
    ) -> _SinglePartitionSeries:
        """Add the last non-null value at or before each row as ``_before_*``, the next as ``_after_*``.

        ``_after_*`` is correct on every row only for columns in ``everywhere``. Other columns use
        the series' first non-null value, which is much cheaper to compute but correct only where
        ``_before_*`` is null.
        """
        exprs = {
            f"_before_{c}": f"last({c}, true) OVER ({self.window} {_CUMULATIVE_FRAME})"
            for c in columns
        }
        for c in columns:
            next_non_null = f"lead({c}) IGNORE NULLS OVER ({self.window})"
            first_non_null = f"first({c}, true) OVER ({self.window} {_UNBOUNDED_FRAME})"
            exprs[f"_after_{c}"] = next_non_null if c in everywhere else first_non_null
        return self.derive(exprs)

    def totals(self, values: Mapping[str, str]) -> _SinglePartitionSeries:
        columns = {}
        for name, value in values.items():
            columns[f"{name}_so_far"] = (
                f"sum({value}) OVER ({self.window} {_CUMULATIVE_FRAME})"
            )
            columns[f"{name}_total"] = (
                f"sum({value}) OVER ({self.window} {_UNBOUNDED_FRAME})"
            )
        return self.derive(columns)


@dataclass(frozen=True)
class _BlockPartitionedSeries(_SinglePartitionSeries):
    """Series split into blocks of up to ``block_rows`` rows, each one partition of ``window``."""

    block_rows: int

    _ACROSS = "PARTITION BY _series ORDER BY _block"

    @classmethod
    def cut(
        cls, df: DataFrame, hot: HotGroups, order_by: Sequence[str], descending: bool
    ) -> _BlockPartitionedSeries:
        sort_cols = [*hot.keys, *map(desc if descending else asc, order_by)]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        sorted_df = materialize(
            sorted_df.withColumn("_at", monotonically_increasing_id())
        )
        # These IDs hold the partition ID in the upper bits and the row offset in the lower 33.
        partition_id = "int(shiftright(_at, 33))"
        partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
        offsets = accumulate(
            (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
            initial=0,
        )
        offset_sql = (
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
        )
        # The square root keeps both the block size and the number of blocks per series small.
        block_rows = max(hot.piece_rows, math.isqrt(hot.largest))
        return (
            cls(sorted_df, "PARTITION BY _series, _block ORDER BY _at", block_rows)
            .derive({"_at": f"{offset_sql} + _at % {2**33}L"})
            .derive({"_series": f"struct({', '.join(hot.keys) or 0})"})
            .derive({"_block": f"_at div {block_rows}"})
        )

    def positioned(self) -> _BlockPartitionedSeries:
        return self

    def trailing(self, columns: Mapping[str, TrailingExpr]) -> _BlockPartitionedSeries:
        max_lookback = max(column.reach for column in columns.values())
        target_blocks = (
            f"explode(sequence(_block, (_at + {max_lookback}) div {self.block_rows}))"
        )
        overlapping = _SinglePartitionSeries.trailing(
            self.derive({"_block": target_blocks}), columns
        )
        return replace(
            self, rows=overlapping.rows.filter(f"_block = _at div {self.block_rows}")
        )

    def neighbours(
        self, columns: Sequence[str], everywhere: Collection[str]
    ) -> _SinglePartitionSeries:
        cross_block_exprs, merged_exprs = {}, {}
        for c in columns:
            agg_args = f"{c}, if({c} IS NULL, NULL, _at)"
            cross_block_exprs[f"_into_{c}"] = (
                f"lag(max_by({agg_args})) IGNORE NULLS OVER ({self._ACROSS})"
            )
            cross_block_exprs[f"_past_{c}"] = (
                f"lead(min_by({agg_args})) IGNORE NULLS OVER ({self._ACROSS})"
            )
            merged_exprs[f"_before_{c}"] = f"coalesce(_before_{c}, _into_{c})"
            merged_exprs[f"_after_{c}"] = f"coalesce(_after_{c}, _past_{c})"
        within_block = super().neighbours(columns, everywhere)
        return self._add_block_summary(within_block, cross_block_exprs).derive(
            merged_exprs
        )

    def totals(self, values: Mapping[str, str]) -> _SinglePartitionSeries:
        cross_block_exprs, columns = {}, {}
        for name, value in values.items():
            cross_block_exprs[f"_into_{name}"] = (
                f"sum(sum({value})) OVER ({self._ACROSS} {_PRECEDING_FRAME})"
            )
            cross_block_exprs[f"{name}_total"] = (
                f"sum(sum({value})) OVER ({self._ACROSS} {_UNBOUNDED_FRAME})"
            )
            columns[f"{name}_so_far"] = f"coalesce(_into_{name}, 0) + {name}_so_far"
        return self._add_block_summary(
            super().totals(values), cross_block_exprs
        ).derive(columns)

    def _add_block_summary(
        self, part: _SinglePartitionSeries, columns: Mapping[str, str]
    ) -> _SinglePartitionSeries:
        """Compute ``columns`` on one aggregated row per block and join them to ``part``."""
        join_keys = ["_series", "_block"]
        summary_df = self.rows.groupBy(join_keys).agg(
            *(expr(sql).alias(name) for name, sql in columns.items())
        )
        # A hash join preserves the sort order that the next window needs.
        joined_df = part.rows.drop(*columns).join(
            summary_df.hint("shuffle_hash"), join_keys
        )
        return replace(part, rows=joined_df)


@dataclass(frozen=True)
class Series:
    """A DataFrame grouped into ordered series. Operations chain, and ``rows`` returns the result."""

    columns: tuple[str, ...]
    parts: tuple[_SinglePartitionSeries, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] | HotGroups,
        order_by: Sequence[str] = ("time",),
        *,
        descending: bool = False,
        drop_copies: bool = False,
    ) -> Series:
        """Create one series per distinct value of ``keys``, sorted by ``order_by``.

        Skew detection runs first, unless ``keys`` is already a ``HotGroups``. ``drop_copies``
        deduplicates on the key and sort columns without an extra shuffle.
        """
        hot = keys if isinstance(keys, HotGroups) else HotGroups.measure(df, keys)
        regular_df, hot_df = hot.separate(df) if hot else (df, None)
        cores = get_default_parallelism(df.sparkSession)
        if hot.keys and hot.total // cores in _SMALL_TABLE_ROWS_PER_CORE:
            regular_df = regular_df.repartition(cores, *hot.keys)
        order_sql = ", ".join(
            f"{column} DESC" if descending else column for column in order_by
        )
        window = f"PARTITION BY {', '.join(hot.keys) or 'true'} ORDER BY {order_sql}"
        if drop_copies:
            matches_previous = [
                f"{column} <=> lag({column}) OVER ({window})" for column in order_by
            ]
            is_duplicate = " AND ".join(
                [f"row_number() OVER ({window}) > 1", *matches_previous]
            )
            regular_df = _with_sql_columns(regular_df, {"_copy": is_duplicate}).filter(
                "NOT _copy"
            )
        parts = [_SinglePartitionSeries(regular_df, window)]
        if hot:
            hot_df = (
                hot_df.dropDuplicates([*hot.keys, *order_by]) if drop_copies else hot_df
            )
            parts.append(_BlockPartitionedSeries.cut(hot_df, hot, order_by, descending))
        return cls(tuple(df.columns), tuple(parts))

    @classmethod
    def daily(cls, daily_df: DataFrame, date_col: str) -> Series:
        """Create a single series from one row per date, which is too small to need skew detection."""
        return cls.of(daily_df, HotGroups([]), [date_col])

    @property
    def rows(self) -> DataFrame:
        return reduce(
            DataFrame.union, (part.rows.select(*self.columns) for part in self.parts)
        )

    def derive(self, **columns: str) -> Series:
        """Add columns defined by row-level SQL expressions."""
        return self._then([part.derive(columns) for part in self.parts], columns)

    def trailing(self, **columns: TrailingExpr) -> Series:
        """Add columns computed over a trailing window with a fixed number of rows."""
        return self._then([part.trailing(columns) for part in self.parts], columns)

    def totals(self, **values: str) -> Series:
        """Add a running sum ``<name>_so_far`` and a total ``<name>_total`` per non-null SQL expression."""
        new_cols = [
            f"{name}_{suffix}" for name in values for suffix in ("so_far", "total")
        ]
        return self._then([part.totals(values) for part in self.parts], new_cols)

    def fill(
        self,
        *,
        interpolate: Sequence[str] = (),
        carry: Sequence[str] = (),
        forward: Sequence[str] = (),
    ) -> Series:
        """Fill nulls within each series. An all-null column stays null.

        ``interpolate`` uses linear interpolation by row position, and the nearest value at either
        end. ``carry`` forward-fills, then backward-fills. ``forward`` only forward-fills.
        """
        return self._then(
            [_fill_nulls(part, interpolate, carry, forward) for part in self.parts], ()
        )

    def _then(
        self, parts: Sequence[_SinglePartitionSeries], new_cols: Sequence[str]
    ) -> Series:
        return Series(tuple(dict.fromkeys((*self.columns, *new_cols))), tuple(parts))


def _fill_nulls(
    part: _SinglePartitionSeries,
    interpolate: Sequence[str],
    carry: Sequence[str],
    forward: Sequence[str],
) -> _SinglePartitionSeries:
    non_null_positions = {
        f"_at_{c}": f"if({c} IS NULL, NULL, _at)" for c in interpolate
    }
    if interpolate:
        part = part.positioned().derive(non_null_positions)
    interpolation_cols = [*interpolate, *non_null_positions]
    part = part.neighbours(
        [*interpolation_cols, *carry, *forward], everywhere=interpolation_cols
    )
    fill_exprs = {c: f"_before_{c}" for c in forward}
    fill_exprs |= {c: f"coalesce(_before_{c}, _after_{c})" for c in carry}
    for c in interpolate:
        slope = (
            f"try_divide(_after_{c} - _before_{c}, _after__at_{c} - _before__at_{c})"
        )
        interpolated = f"_before_{c} + {slope} * (_at - _before__at_{c})"
        fill_exprs[c] = f"coalesce({c}, {interpolated}, _before_{c}, _after_{c})"
    return part.derive(fill_exprs)
