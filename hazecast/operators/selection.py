"""Per-group row selection. Each selection operator reduces its input map-side, before the shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``, plus any group ``aggregates``."""
    return _winner(F.min, df, keys, order_by, aggregates)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus any group ``aggregates``."""
    return _winner(F.max, df, keys, order_by, aggregates)


def _winner(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_row = agg_func(struct(*order_by, *value_cols)).alias("_winner")
    extra_aggs = (column.alias(name) for name, column in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .select(*keys, "_winner.*", *aggregates)
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each map task
    shuffles only its local top ``n`` per group, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest ``n`` hourly rows of each series, with ``recency`` 1 for the most recent."""
    return get_top_n_per_group(df, keys, [desc("time")], n, "recency")
