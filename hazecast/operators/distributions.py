"""Exact and approximate distribution statistics for numeric columns.

Exact statistics are computed from value counts, with quantiles derived from cumulative counts.
Unlike Spark's ``percentile``, this never holds all of a group's values in a single task's memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    map_from_entries,
    struct,
    when,
)

from hazecast.functions.numbers import nested_literal
from hazecast.operators.series import Series
from hazecast.operators.skew import HotGroups, salted_join
from hazecast.session import materialize, create_small_df

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Box-plot fences lie this many IQRs beyond the quartiles; the tolerance absorbs rounding error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# A sample of this size almost always gives bounds that contain the full table's median.
_BOUNDING_ROWS = 300_000


def unpivot_numeric_columns(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` to long format: ``id_cols, place, value``.

    ``place`` is the column index; grouping by it is about twice as fast as grouping by name.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return rows.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (place, value)"
    )


def column_name_from_index(columns: Sequence[str]) -> Column:
    return nested_literal(list(columns), "array<string>")[col("place")]


class ValueCounts:
    """Value frequencies per group and column, computed once.

    Set ``modest`` when the table is known to be too small for hot keys and only one result is
    needed. This skips skew detection and materialization.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        keys: Sequence[str] = (),
        modest: bool = False,
    ):
        self.groups = [*keys, "column_name"]
        grouped = (
            unpivot_numeric_columns(rows, columns, keys)
            .dropna(subset="value")
            .groupBy(*keys, "place", "value")
        )
        counts_df = grouped.agg(F.count("*").alias("frequency"))
        named_df = counts_df.withColumn(
            "column_name", column_name_from_index(columns)
        ).drop("place")
        self.counts = named_df if modest else materialize(named_df)
        self.hot = (
            HotGroups(self.groups)
            if modest
            else HotGroups.measure(self.counts, self.groups)
        )

    def summary(self) -> DataFrame:
        """Compute count, mean, sample stddev, min/max, quartiles, skewness and kurtosis per column.

        Quartiles use linear interpolation. Skewness and excess kurtosis are bias-corrected for
        sample size and are 0 for a constant column. All-null columns are omitted.
        """
        cumulative = Series.of(self.counts, self.hot, ["value"])
        cumulative = cumulative.totals(n="frequency", mass="value * frequency").rows
        deviation = "value - mass_total / n_total"
        stat_exprs = {
            "n": "sum(frequency)",
            "mean": "max(mass_total / n_total)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            **{name: _quantile_sql(quantile) for name, quantile in QUARTILES.items()},
            **{
                f"m{k}": f"sum(frequency * pow({deviation}, {k}) / n_total)"
                for k in (2, 3, 4)
            },
        }
        moments_df = cumulative.groupBy(*self.groups).agg(
            *(expr(f"{sql} AS {name}") for name, sql in stat_exprs.items())
        )

        def build_guarded_sql(min_count: int, formula: str) -> str:
            is_constant = "min_value = max_value OR m2 * m2 = 0"
            return f"CASE WHEN n < {min_count} THEN NULL WHEN {is_constant} THEN 0 ELSE {formula} END"

        skewness = "m3 / pow(m2, 1.5) * sqrt(n * (n - 1D)) / (n - 2)"
        kurtosis = (
            "((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2D) * (n - 3))"
        )
        return moments_df.selectExpr(
            *self.groups,
            "n AS value_count",
            "mean",
            f"{build_guarded_sql(2, 'sqrt(m2 * n / (n - 1))')} AS std",
            "min_value",
            *QUARTILES,
            "max_value",
            f"{build_guarded_sql(3, skewness)} AS skewness",
            f"{build_guarded_sql(4, kurtosis)} AS kurtosis",
        )

    def medians(self) -> DataFrame:
        """Compute only the ``median``, with a much smaller query plan than ``summary``."""
        cumulative_df = (
            Series.of(self.counts, self.hot, ["value"]).totals(n="frequency").rows
        )
        return cumulative_df.groupBy(*self.groups).agg(
            expr(f"{_quantile_sql(0.5)} AS median")
        )

    def fences(self) -> DataFrame:
        """Compute the quartiles and the IQR fences used to detect outliers."""
        iqr_margin = f"{IQR_MULTIPLIER}D * (q75 - q25)"
        return self.summary().selectExpr(
            *self.groups,
            "q25 AS q1",
            "median",
            "q75 AS q3",
            f"q25 - {iqr_margin} - {FENCE_TOLERANCE} AS low_fence",
            f"q75 + {iqr_margin} + {FENCE_TOLERANCE} AS high_fence",
        )

    def box_plot(self) -> DataFrame:
        """Compute quartiles, whiskers, and low and high outlier counts."""
        with_fences_df = salted_join(self.counts, self.fences(), self.hot, ["value"])
        return with_fences_df.groupBy(*self.groups).agg(
            F.sum("frequency").alias("value_count"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            expr("min(if(value < low_fence, q1, least(value, q1))) AS whisker_low"),
            expr(
                "max(if(value > high_fence, q3, greatest(value, q3))) AS whisker_high"
            ),
            expr("sum(if(value < low_fence, frequency, 0)) AS low_outliers"),
            expr("sum(if(value > high_fence, frequency, 0)) AS high_outliers"),
        )


def _quantile_sql(quantile: float) -> str:
    position = f"{quantile}D * (n_total - 1)"
    lower = f"min(if(n_so_far > floor({position}), value, NULL))"
    upper = f"min(if(n_so_far > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute table-wide summary statistics per column. All-null columns have a count of 0."""
    column_names_df = create_small_df(
        rows.sparkSession, zip(columns), "column_name string"
    )
    summary_df = column_names_df.join(
        ValueCounts(rows, columns).summary(), "column_name", "left"
    )
    return summary_df.fillna(0, ["value_count"])


def medians(
    rows: DataFrame,
    columns: Sequence[str],
    narrow_from: int = 2_000_000,
    row_count: int | None = None,
) -> dict[str, float]:
    """Return the exact median of each column, or 0 for a column with no non-null values.

    With at least ``narrow_from`` rows, an extra pass to reduce cardinality first is worthwhile.
    Pass ``row_count``, if known, to avoid a count action.
    """
    count = rows.count() if row_count is None else row_count
    if count < max(narrow_from, 1):
        return _compute_medians(rows, columns, modest=True)
    sample_df = rows.sample(min(_BOUNDING_ROWS / count, 1.0), seed=0)
    column_medians = _compute_medians(
        _narrow_to_median_range(rows, columns, sample_df), columns
    )
    if retry_cols := [
        name for name in columns if not math.isfinite(column_medians[name])
    ]:
        column_medians |= _compute_medians(
            _narrow_to_median_range(rows, retry_cols, rows), retry_cols
        )
    return column_medians


def _compute_medians(
    rows: DataFrame, columns: Sequence[str], modest: bool = False
) -> dict[str, float]:
    median_rows = ValueCounts(rows, columns, modest=modest).medians().collect()
    return dict.fromkeys(columns, 0.0) | dict(median_rows)


def _narrow_to_median_range(
    rows: DataFrame, columns: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Replace values below or above roughly the middle 1% of ``reference_df`` with -inf or +inf.

    A median that remains finite is unchanged. This always holds when ``reference_df`` is ``rows``:
    the sketch's rank error is at most 0.1%, so with at least 1,000 values, its 49.5th and 50.5th
    percentiles bound both middle values.
    """
    bounds_template = "if(count({0}) >= 1000, percentile_approx({0}, array(0.495, 0.505), 1000), NULL)"
    [bounds_row] = reference_df.selectExpr(
        *map(bounds_template.format, columns)
    ).collect()
    narrowed_cols = {}
    for name, bounds in zip(columns, bounds_row):
        if bounds:
            value, (low, high) = col(name), bounds
            out_of_range = when(value < low, -math.inf).when(value > high, math.inf)
            narrowed_cols[name] = out_of_range.otherwise(value)
    return rows.withColumns(narrowed_cols)


def find_outliers(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the values outside their group's box-plot fences, with each row's other columns.

    Each row is joined to all of its group's fences before being unpivoted, so it is shuffled once
    regardless of the number of columns, and never sorted.
    """
    id_cols = [name for name in rows.columns if name not in columns]
    value_counts = ValueCounts(rows, columns, keys)
    fence_struct = struct("low_fence", "high_fence")
    fences_by_column = map_from_entries(
        collect_list(struct("column_name", fence_struct))
    )
    fences_df = (
        value_counts.fences().groupBy(*keys).agg(fences_by_column.alias("_fences"))
    )
    non_null_df = rows.filter(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))
    if keys:
        hot_groups = HotGroups.measure(value_counts.counts, keys, "sum(frequency)")
        with_fences_df = salted_join(
            non_null_df, fences_df.hint("shuffle_hash"), hot_groups, id_cols
        )
    else:
        with_fences_df = non_null_df.crossJoin(broadcast(fences_df))
    long_df = unpivot_numeric_columns(with_fences_df, columns, [*id_cols, "_fences"])
    long_df = long_df.withColumn("column_name", column_name_from_index(columns))
    fence_exprs = (
        f"_fences[column_name].{side} AS {side}" for side in ("low_fence", "high_fence")
    )
    candidates_df = long_df.selectExpr(*id_cols, "column_name", "value", *fence_exprs)
    return candidates_df.filter("value NOT BETWEEN low_fence AND high_fence")


def compute_approx_quartiles(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute exact count, min and max, and quartiles with a rank error of about ``1 / accuracy``.

    This takes a single pass and shuffles only small, mergeable sketches.
    """
    quantiles_sql = ", ".join(map(str, QUARTILES.values()))
    sketches_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS value_count, min({name}) AS min_value,"
        f" percentile_approx({name}, array({quantiles_sql}), {accuracy}) AS quartiles,"
        f" max({name}) AS max_value)"
        for name in columns
    )
    sketches_df = rows.groupBy(*keys).agg(expr(f"array({sketches_sql}) AS sketches"))
    stats_df = sketches_df.select(*keys, inline("sketches")).filter("value_count > 0")
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return stats_df.selectExpr(
        *keys, "column_name", "value_count", "min_value", *quartile_exprs, "max_value"
    )
