"""Profiling for hourly tables: coverage, nulls, daily and weekly seasonality, and exceedance rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, to_date, weekday

from hazecast.functions.levels import ALERT_THRESHOLD
from hazecast.functions.times import day_name
from hazecast.schemas import TARGET

# A sketch retains 2**14 hashes: exact below that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def coverage_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for row count, time span and the completeness of ``columns``."""
    null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in columns)
    null_ratio_sql = f"try_divide({null_count_sql}, {len(columns)} * count(*))"
    return [
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        expr("bigint(CAST(max(time) - min(time) AS INTERVAL HOUR)) AS span_hours"),
        expr(f"{null_count_sql} AS null_cells"),
        expr(f"100 * (1 - {null_ratio_sql}) AS completeness_pct"),
    ]


def overview(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize the row count, time span, completeness and column count of each group."""
    coverage_df = df.groupBy(*keys).agg(*coverage_aggs(df.columns))
    return coverage_df.withColumn("column_count", lit(len(df.columns)))


def null_count_aggs(columns: Sequence[str]) -> list[Column]:
    """Build a null count aggregate for each column."""
    return [expr(f"count_if({name} IS NULL) AS missing_{name}") for name in columns]


def compute_null_profile(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the null count and percentage of each column with nulls, ranked highest first."""
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"), *null_count_aggs(columns)
    )
    return rank_null_counts(counts_df, columns, keys)


def rank_null_counts(
    counts_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build the null profile from each group's ``row_count`` and ``null_count_aggs`` columns."""
    entries = ", ".join(
        f"struct(-missing_{name} AS lack, '{name}' AS name)" for name in columns
    )
    ranking_sql = f"posexplode(sort_array(array({entries}))) AS (place, entry)"
    ranked_df = counts_df.selectExpr(*keys, "row_count", ranking_sql).filter(
        "entry.lack < 0"
    )
    return ranked_df.selectExpr(
        *keys,
        "entry.name AS column_name",
        "-entry.lack AS missing_count",
        "100 * -entry.lack / row_count AS missing_pct",
        "place + 1 AS rank",
    )


def compute_hourly_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean AQI and PM2.5 by hour of day, ignoring rows with a null ``hour``."""
    grouped = df.dropna(subset="hour").groupBy(*keys, "hour")
    return grouped.agg(
        count("*").alias("row_count"),
        avg(TARGET).alias("mean_aqi"),
        avg("pm2_5").alias("mean_pm2_5"),
    )


def compute_weekday_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean AQI by day of week."""
    grouped = df.groupBy(*keys, weekday("time").alias("dayofweek"))
    means_df = grouped.agg(count("*").alias("row_count"), avg(TARGET).alias("mean_aqi"))
    day_name_col = day_name("dayofweek").alias("day_name")
    return means_df.select(*keys, day_name_col, "dayofweek", "row_count", "mean_aqi")


def aggregate_by_hour_of_week(
    df: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the AQI sum and count, plus any ``extra_aggs``, for each hour of the week."""
    grouped = df.groupBy(*keys, "hour", weekday("time").alias("weekday"))
    return grouped.agg(
        F.sum(TARGET).alias("total"), count(TARGET).alias("n"), *extra_aggs
    )


def peak_periods(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find the hours of day and the weekdays with the highest and lowest mean AQI."""
    return find_weekly_peaks(aggregate_by_hour_of_week(df, keys), keys)


def find_weekly_peaks(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``peak_periods`` from the output of ``aggregate_by_hour_of_week``.

    Means are compared to nine decimal places. Ties go to the earliest hour and the alphabetically
    first day name.
    """
    totals_df = totals_df.withColumn("day", day_name("weekday"))
    grouped = totals_df.groupingSets(
        [[*keys, "hour"], [*keys, "day"]], *keys, "hour", "day"
    )
    means_df = grouped.agg(expr("try_divide(sum(total), sum(n)) AS mean")).dropna(
        subset="mean"
    )
    extremes = {
        "peak_hour": ("hour", "-mean"),
        "lowest_hour": ("hour", "mean"),
        "highest_day": ("day", "-mean"),
        "lowest_day": ("day", "mean"),
    }
    aggs = []
    for name, (period, score) in extremes.items():
        sort_key = f"if({period} IS NULL, NULL, struct(round({score}, 9), {period}))"
        aggs.append(expr(f"min_by({period}, {sort_key}) AS {name}"))
        aggs.append(expr(f"min_by(mean, {sort_key}) AS {name}_aqi"))
    return means_df.groupBy(*keys).agg(*aggs)


def exceedance_aggs(aqi_col: str, threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Build counts of all hours, hours with a non-null AQI, and hours at or above ``threshold``."""
    return [
        count("*").alias("hours"),
        count(aqi_col).alias("known_hours"),
        count_if(col(aqi_col) >= threshold).alias("hazard_hours"),
    ]


def compute_exceedance(
    df: DataFrame,
    aqi_col: str,
    keys: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count hours at or above ``threshold``, also as a percentage of all and of non-null hours."""
    counts_df = df.groupBy(*keys).agg(*exceedance_aggs(aqi_col, threshold))
    return counts_df.selectExpr(
        "*",
        "try_divide(100 * hazard_hours, hours) AS pct_of_all",
        "try_divide(100 * hazard_hours, known_hours) AS pct_of_known",
    )


def estimate_redelivery_rate(readings: DataFrame) -> DataFrame:
    """Estimate the duplicate rate and the daily and cumulative distinct city-hours by landing date.

    A theta sketch retains the smallest hashes, so unlike ``hll_sketch_agg`` its estimate does not
    depend on row order. The cumulative union processes only one sketch per calendar day.
    """
    daily_df = readings.groupBy(to_date("landed_at").alias("landed_date")).agg(
        count("*").alias("row_count"),
        expr(f"theta_sketch_agg(xxhash64(city, time), {SKETCH_BITS}) AS sketch"),
    )
    cumulative_sketch = (
        f"theta_union_agg(sketch, {SKETCH_BITS}) OVER (ORDER BY landed_date)"
    )
    estimates_df = daily_df.selectExpr(
        "landed_date",
        "row_count",
        "least(theta_sketch_estimate(sketch), row_count) AS distinct_hours",
        f"theta_sketch_estimate({cumulative_sketch}) AS distinct_hours_so_far",
    )
    return estimates_df.withColumn(
        "repeat_share", expr("1 - distinct_hours / row_count")
    )
