"""Exploratory analysis of the whole feature table and of each city's readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, stddev_samp

from hazecast.functions.levels import ALERT_THRESHOLD
from hazecast.operators import profiles
from hazecast.operators.correlation import (
    compute_correlation_matrix,
    select_target_submatrix,
    collect_ranked_features,
    select_top_correlations,
    compute_target_correlations,
    extract_target_correlations,
)
from hazecast.operators.distributions import ValueCounts, describe
from hazecast.operators.features import build_features
from hazecast.operators.histograms import Bins, compute_histogram
from hazecast.operators.readings import deduplicate_by_city_hour
from hazecast.operators.selection import get_top_n_per_group, union_by_name
from hazecast.operators.series import Series
from hazecast.schemas import FEATURES, HOUR_KEY, MEASURES, TARGET
from hazecast.session import run_concurrently, materialize

REPORT_FEATURE_COUNT = 10
INSIGHT_FEATURE_COUNT = 3

SUMMARY_COLUMNS = (
    *("row_count", "first_time", "last_time", "null_cells"),
    *(
        "mean_aqi",
        "median_aqi",
        "std_aqi",
        "min_aqi",
        "max_aqi",
        "hazardous_rows",
        "hazardous_pct",
    ),
    *("peak_hour", "lowest_hour", "highest_day", "lowest_day", "top_features"),
)

# Rolling means of a stuck sensor vary by floating-point error, which causes spurious correlations.
_RANGE_TOLERANCE = 1e-9


def write_store_report(store_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the report tables as Parquet under ``output_dir`` and return the summary row."""
    spark = store_df.sparkSession
    numeric_cols = [*FEATURES, TARGET]

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    def write_overview() -> DataFrame:
        overview_aggs = [
            *profiles.coverage_aggs(store_df.columns),
            *profiles.exceedance_aggs(TARGET),
        ]
        aqi_range = array(F.min(TARGET), F.max(TARGET)).alias("aqi_range")
        null_aggs = profiles.null_count_aggs(store_df.columns)
        overview_df = write_and_reload(
            "overview", store_df.agg(*overview_aggs, aqi_range, *null_aggs)
        )
        write_and_reload(
            "missing_values", profiles.rank_null_counts(overview_df, store_df.columns)
        )
        bins = Bins.spanning(
            overview_df.select(explode("aqi_range").alias(TARGET)), [TARGET]
        )
        write_and_reload("target_histogram", compute_histogram(store_df, bins))
        return overview_df.selectExpr(
            "row_count",
            "first_time",
            "last_time",
            "null_cells",
            "hazard_hours AS hazardous_rows",
            "try_divide(100 * hazard_hours, row_count) AS hazardous_pct",
        )

    def write_column_stats() -> DataFrame:
        stats_df = write_and_reload(
            "column_statistics", describe(store_df, numeric_cols)
        )
        return stats_df.filter(col("column_name") == TARGET).selectExpr(
            "mean AS mean_aqi",
            "median AS median_aqi",
            "std AS std_aqi",
            "min_value AS min_aqi",
            "max_value AS max_aqi",
        )

    def write_seasonality() -> DataFrame:
        pm25_aggs = F.sum("pm2_5").alias("pm_total"), count("pm2_5").alias("pm_n")
        hour_of_week_df = materialize(
            profiles.aggregate_by_hour_of_week(
                store_df, (), count("*").alias("rows"), *pm25_aggs
            )
        )
        grouped_by_hour = hour_of_week_df.dropna(subset="hour").groupBy("hour")
        hourly_means_df = grouped_by_hour.agg(
            expr("sum(rows) AS row_count"),
            expr("try_divide(sum(total), sum(n)) AS mean_aqi"),
            expr("try_divide(sum(pm_total), sum(pm_n)) AS mean_pm2_5"),
        )
        write_and_reload("hourly_means", hourly_means_df)
        peaks_df = write_and_reload(
            "peak_periods", profiles.find_weekly_peaks(hour_of_week_df)
        )
        return peaks_df.select("peak_hour", "lowest_hour", "highest_day", "lowest_day")

    def write_correlations() -> DataFrame:
        matrix_df = write_and_reload(
            "correlations", compute_correlation_matrix(store_df, numeric_cols)
        )
        write_and_reload("top_correlations", select_target_submatrix(matrix_df, TARGET))
        top_corr_df = select_top_correlations(
            extract_target_correlations(matrix_df, TARGET), REPORT_FEATURE_COUNT
        )
        return top_corr_df.agg(collect_ranked_features().alias("top_features"))

    sections_df = union_by_name(
        run_concurrently(
            spark,
            [write_overview, write_column_stats, write_seasonality, write_correlations],
        )
    )
    summary_df = sections_df.selectExpr(
        *(f"first({name}, true) AS {name}" for name in SUMMARY_COLUMNS)
    )
    return write_and_reload("summary", summary_df)


def build_city_insights(readings_df: DataFrame) -> DataFrame:
    """Summarize coverage, pollution, exceedance rate, completeness and top features per city."""
    history_df = materialize(
        deduplicate_by_city_hour(readings_df).select(*HOUR_KEY, *MEASURES)
    )

    def coalesce_aqi_aggs(agg_template: str) -> str:
        return f"coalesce({agg_template.format('us_aqi')}, {agg_template.format('european_aqi')})"

    city_stats_df = history_df.groupBy("city").agg(
        *profiles.coverage_aggs(history_df.columns),
        avg("pm2_5").alias("pm25_mean"),
        F.min("pm2_5").alias("pm25_min"),
        F.max("pm2_5").alias("pm25_max"),
        stddev_samp("pm2_5").alias("pm25_std"),
        expr(coalesce_aqi_aggs("avg({})")).alias("aqi_mean"),
        expr(coalesce_aqi_aggs(f"100 * avg(int({{}} >= {ALERT_THRESHOLD}))")).alias(
            "moderate_pct"
        ),
    )
    features_df = build_features(Series.of(history_df, ["city"]))
    corr_df = compute_target_correlations(
        features_df, FEATURES, TARGET, ["city"], _RANGE_TOLERANCE
    )
    top_corr_df = select_top_correlations(
        corr_df.dropna(subset="correlation"), INSIGHT_FEATURE_COUNT, ["city"], places=6
    )
    top_features_df = top_corr_df.groupBy("city").agg(
        collect_ranked_features().alias("top_features")
    )
    return city_stats_df.join(top_features_df, "city", "left").selectExpr(
        "city",
        "row_count AS records",
        "span_hours",
        "pm25_mean",
        "pm25_min",
        "pm25_max",
        "pm25_std",
        "aqi_mean",
        "moderate_pct",
        "null_cells AS missing_cells",
        "completeness_pct",
        "coalesce(top_features, array()) AS top_features",
    )


def describe_aqi_distribution(readings_df: DataFrame) -> DataFrame:
    """Compute US AQI statistics per city, falling back to European AQI if it has no US values."""
    aqi_cols = ("us_aqi", "european_aqi")
    stats_df = ValueCounts(
        deduplicate_by_city_hour(readings_df, aqi_cols), aqi_cols, ["city"]
    ).summary()
    preferred_df = get_top_n_per_group(
        stats_df, ["city"], [col("column_name") != aqi_cols[0]], 1
    )
    return preferred_df.selectExpr(
        "city",
        "column_name AS aqi_column",
        "value_count",
        "mean",
        "median",
        "std",
        "min_value",
        "max_value",
        "skewness",
        "kurtosis",
    )
