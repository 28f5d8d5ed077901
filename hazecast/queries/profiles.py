"""Exploratory statistics for the feature table and raw readings."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import correlation, distributions, histograms, profiles
from hazecast.operators.features import get_feature_columns
from hazecast.operators.readings import (
    deduplicate_by_fetch_hour,
    deduplicate_by_city_hour,
)
from hazecast.plans import exploration
from hazecast.schemas import AIR_MEASURES, MEASURES, TARGET, WEATHER_MEASURES
from hazecast.session import make_scratch_path
from hazecast.sources.tables import read_table

HISTOGRAM_MEASURES = (*AIR_MEASURES, "temperature_2m", "relative_humidity_2m")


def store_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an EDA report for the full feature table and return its summary statistics."""
    features_df = read_table(spark, data_dir, "feature_store")
    return exploration.write_store_report(
        features_df, make_scratch_path(spark, "report")
    )


def city_eda_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, pollution, completeness and the top three correlated features per city."""
    return exploration.build_city_insights(read_table(spark, data_dir, "readings"))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's row count, time range and completeness per city."""
    return profiles.overview(read_table(spark, data_dir, "feature_store"), ["city"])


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each feature and the target."""
    features_df = read_table(spark, data_dir, "feature_store")
    stats_df = distributions.describe(
        features_df, [*get_feature_columns(features_df), TARGET]
    )
    return stats_df.drop("skewness", "kurtosis")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's measures with missing values by descending null count."""
    readings_df = deduplicate_by_fetch_hour(
        read_table(spark, data_dir, "readings"), "city", *MEASURES
    )
    return profiles.compute_null_profile(readings_df, MEASURES, ["city"])


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency, spread, skewness and kurtosis of AQI per city."""
    return exploration.describe_aqi_distribution(
        read_table(spark, data_dir, "readings")
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI and PM2.5 by city and hour of day."""
    return profiles.compute_hourly_profile(
        read_table(spark, data_dir, "feature_store"), ["city"]
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI by city and day of week."""
    return profiles.compute_weekday_profile(
        read_table(spark, data_dir, "feature_store"), ["city"]
    )


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day and weekday with the highest and lowest mean AQI per city."""
    return profiles.peak_periods(read_table(spark, data_dir, "feature_store"), ["city"])


def exceedance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of hours with US AQI >= 100, over all hours and non-null hours."""
    hourly_df = deduplicate_by_city_hour(
        read_table(spark, data_dir, "readings"), ("us_aqi",)
    )
    return profiles.compute_exceedance(hourly_df, "us_aqi", ["city"])


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the air quality measures, temperature and humidity."""
    readings_df = read_table(spark, data_dir, "readings")
    bins = histograms.Bins.spanning(readings_df, HISTOGRAM_MEASURES)
    return histograms.compute_histogram(
        deduplicate_by_fetch_hour(readings_df, *HISTOGRAM_MEASURES), bins
    )


def weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 across 30 bins each of temperature, humidity and wind speed."""
    readings_df = read_table(spark, data_dir, "readings").dropna(subset="pm2_5")
    bins = histograms.Bins.spanning(readings_df, WEATHER_MEASURES)
    hourly_df = deduplicate_by_fetch_hour(readings_df, "pm2_5", *WEATHER_MEASURES)
    return histograms.compute_binned_response(hourly_df, bins, "pm2_5")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts per city and air quality measure."""
    readings_df = deduplicate_by_fetch_hour(
        read_table(spark, data_dir, "readings"), "city", *AIR_MEASURES
    )
    return distributions.ValueCounts(readings_df, AIR_MEASURES, ["city"]).box_plot()


def outlying_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air quality readings outside their city's IQR bounds, with fetch ID and time."""
    readings_df = deduplicate_by_fetch_hour(
        read_table(spark, data_dir, "readings"), "city", *AIR_MEASURES
    )
    return distributions.find_outliers(readings_df, AIR_MEASURES, ["city"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the feature table's numeric columns."""
    features_df = read_table(spark, data_dir, "feature_store")
    return correlation.compute_correlation_matrix(
        features_df, [*get_feature_columns(features_df), TARGET]
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features most strongly correlated with AQI in each city."""
    features_df = read_table(spark, data_dir, "feature_store")
    correlations_df = correlation.compute_target_correlations(
        features_df, get_feature_columns(features_df), TARGET, ["city"]
    )
    top_df = correlation.select_top_correlations(
        correlations_df, 10, ["city"], places=6
    )
    return top_df.select("city", "rank", "feature", "correlation")


def top_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix for the target and its eight most correlated features."""
    return correlation.select_target_submatrix(
        correlation_matrix(spark, data_dir), TARGET
    )


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per city and measure in a single pass."""
    readings_df = read_table(spark, data_dir, "readings")
    return distributions.compute_approx_quartiles(readings_df, MEASURES, ["city"])


def approx_redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct share of each day's delivered readings and the cumulative growth."""
    return profiles.estimate_redelivery_rate(read_table(spark, data_dir, "readings"))
