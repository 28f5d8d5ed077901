"""Pearson correlations over pairwise complete rows, where both columns are non-null.

A correlation is null when either column is constant on those rows. This is detected from the min
and max, because floating-point error can give a constant column a tiny non-zero variance.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit

from hazecast.operators.distributions import (
    unpivot_numeric_columns,
    column_name_from_index,
)
from hazecast.operators.selection import get_top_n_per_group
from hazecast.session import materialize, create_small_df

_PARTIAL_MOMENTS_SCHEMA = (
    "pair int, n double, co_moment double, mean_a double, squares_a double, min_a double,"
    " max_a double, mean_b double, squares_b double, min_b double, max_b double"
)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the central moments of every column pair within one partition."""
    origin = np.nan
    sums = 0.0
    mins = np.nan
    maxs = np.nan
    for batch in filter(len, batches):
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        # Shift each column by its first valid value to avoid catastrophic cancellation.
        first_valid = np.take_along_axis(
            values, is_valid.argmax(axis=1, keepdims=True), axis=1
        )
        origin = np.where(np.isnan(origin), first_valid, origin)
        shifted = np.where(is_valid, values - origin, 0.0)
        weights = is_valid.astype(float)
        products = [
            weights @ weights.T,
            shifted @ weights.T,
            shifted**2 @ weights.T,
            shifted @ shifted.T,
        ]
        sums = sums + np.stack(products)
        unique_masks = {mask.tobytes(): mask for mask in is_valid}
        ranges = {
            key: _compute_min_max(values.compress(mask, axis=1))
            for key, mask in unique_masks.items()
        }
        batch_mins, batch_maxs = np.stack(
            [ranges[mask.tobytes()] for mask in is_valid], axis=-1
        )
        mins = np.fmin(mins, batch_mins)
        maxs = np.fmax(maxs, batch_maxs)
    if np.ndim(sums):
        n, shifted_sum, sum_squares, cross_products = sums
        shifted_mean = shifted_sum / np.maximum(n, 1)
        column_stats = [
            origin + shifted_mean,
            sum_squares - shifted_sum * shifted_mean,
            mins,
            maxs,
        ]
        stats = [
            n,
            cross_products - shifted_sum * shifted_mean.T,
            *column_stats,
            *(stat.T for stat in column_stats),
        ]
        pair_ids = np.flatnonzero(n).astype(np.int32)
        names = [column.split()[0] for column in _PARTIAL_MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch(
            [pair_ids, *(stat.ravel()[pair_ids] for stat in stats)], names
        )


def _compute_min_max(values: np.ndarray) -> np.ndarray:
    return np.stack(
        [f.reduce(values, axis=1, initial=np.nan) for f in (np.fmin, np.fmax)]
    )


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, pair_count, mean_a, co_moment, correlation`` per ordered pair.

    Hundreds of aggregates are too wide for Spark's code generation, so each task reduces its
    partition with a few matrix products, and Spark merges one row per pair and partition.
    """
    doubles_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    partial_df = doubles_df.mapInArrow(
        _compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = "OVER (PARTITION BY pair)"
    shift_exprs = (
        f"mean_{s} - sum(n * mean_{s}) {pair_window} / sum(n) {pair_window} AS shift_{s}"
        for s in "ab"
    )
    merged_df = (
        partial_df.selectExpr("*", *shift_exprs)
        .groupBy("pair")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * mean_a) / sum(n) AS mean_a"),
            expr("sum(co_moment + n * shift_a * shift_b) AS co_moment"),
            expr("sqrt(sum(squares_a + n * shift_a * shift_a)) AS norm_a"),
            expr("sqrt(sum(squares_b + n * shift_b * shift_b)) AS norm_b"),
            expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS varies"),
        )
    )
    pairs = [
        (pair_id, a, b) for pair_id, (a, b) in enumerate(product(columns, repeat=2))
    ]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(merged_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "bigint(coalesce(n, 0)) AS pair_count",
        "mean_a",
        "if(varies, co_moment, 0) AS co_moment",
        f"if(varies, {_correlation_sql('co_moment', 'norm_a * norm_b')}, NULL) AS correlation",
    )


def _correlation_sql(covariance: str, stddev_product: str) -> str:
    ratio = f"nanvl(try_divide({covariance}, {stddev_product}), NULL)"
    return f"if(abs({ratio}) > 1, sign({ratio}), {ratio})"


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered column pair, in long format."""
    return compute_pairwise_moments(df, columns).select(
        "column_a", "column_b", "pair_count", "correlation"
    )


def compute_target_correlations(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    min_range: float = 0.0,
) -> DataFrame:
    """Correlate each feature with the target, returning ``keys, feature, pair_count, correlation``.

    A column whose range is less than ``min_range`` is treated as constant.
    """
    pairs_df = unpivot_numeric_columns(df, features, [*keys, target]).selectExpr(
        *keys,
        "place",
        f"if({target} IS NULL, NULL, value) AS x",
        f"if(value IS NULL, NULL, {target}) AS y",
    )
    smaller_range = "least(max(x) - min(x), max(y) - min(y))"
    has_variance = f"{smaller_range} > 0 AND {smaller_range} >= {min_range}"
    coefficient = _correlation_sql("covar_pop(x, y)", "stddev_pop(x) * stddev_pop(y)")
    per_feature_df = pairs_df.groupBy(*keys, "place").agg(
        column_name_from_index(features).alias("feature"),
        count("x").alias("pair_count"),
        expr(f"if({has_variance}, {coefficient}, NULL) AS correlation"),
    )
    correlations_df = per_feature_df.drop("place")
    if keys:
        return correlations_df
    feature_names_df = create_small_df(df.sparkSession, zip(features), "feature string")
    return feature_names_df.join(correlations_df, "feature", "left").fillna(
        0, ["pair_count"]
    )


def select_top_correlations(
    correlations_df: DataFrame, n: int, keys: Sequence[str] = (), places: int = 9
) -> DataFrame:
    """Return the top ``n`` features ranked by absolute correlation, with nulls last.

    Ranking rounds to ``places`` decimals, so ties are broken by name, not by floating-point noise.
    """
    abs_correlation_desc = F.round(F.abs("correlation"), places).desc_nulls_last()
    return get_top_n_per_group(
        correlations_df, keys, [abs_correlation_desc, "feature"], n
    )


def collect_ranked_features() -> Column:
    """Aggregate a group's ``select_top_correlations`` features into an array ordered by rank."""
    return expr("sort_array(collect_list(struct(rank, feature))).feature")


def extract_target_correlations(matrix_df: DataFrame, target: str) -> DataFrame:
    """Return ``feature, correlation`` for every other matrix column against ``target``."""
    target_df = matrix_df.filter(
        (col("column_b") == target) & (col("column_a") != target)
    )
    return target_df.select(col("column_a").alias("feature"), "correlation")


def select_target_submatrix(matrix_df: DataFrame, target: str, n: int = 8) -> DataFrame:
    """Return the submatrix of the target (ranked last) and its ``n`` most correlated features."""
    matrix_df = materialize(matrix_df)
    [(top_features,)] = (
        select_top_correlations(extract_target_correlations(matrix_df, target), n)
        .agg(collect_ranked_features())
        .collect()
    )
    column_order = lit([*top_features, target])
    ranks = {
        f"rank_{s}": array_position(column_order, col(f"column_{s}")).cast("int")
        for s in "ab"
    }
    submatrix_df = matrix_df.withColumns(ranks).filter("rank_a > 0 AND rank_b > 0")
    return submatrix_df.select("column_a", "column_b", *ranks, "correlation")
