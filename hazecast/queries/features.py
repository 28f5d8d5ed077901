"""Feature engineering and time series cleaning queries over readings and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.preparation import Holdout, Scaler, TrainingMatrix
from hazecast.operators import features, readings
from hazecast.operators.selection import get_latest_rows
from hazecast.operators.series import Series
from hazecast.schemas import FEATURE_STORE_SCHEMA, HOUR_KEY, MEASURES, TARGET
from hazecast.session import make_scratch_path
from hazecast.sources.files import Folder
from hazecast.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar, trend and target columns for every fetch, filling missing values."""
    fetch_series = readings.build_fetch_series(read_table(spark, data_dir, "readings"))
    return features.build_features(fetch_series).select(
        "fetch_id", *FEATURE_STORE_SCHEMA.names
    )


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by city and hour, keeping the first arrival and a delivery count."""
    return readings.deduplicate_by_city_hour(read_table(spark, data_dir, "readings"))


def rolling_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and changes in PM2.5 and PM10 for each city, across fetches."""
    city_series = readings.build_city_series(
        read_table(spark, data_dir, "readings"), ("pm2_5", "pm10")
    )
    return features.add_trend_features(city_series).rows


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate air measures and forward/backward fill weather measures for each city."""
    return features.fill_gaps(
        readings.build_city_series(read_table(spark, data_dir, "readings"))
    )


def short_roll_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the what-if model's short-window rolling means and lags for each city."""
    return features.add_what_if_features(
        readings.build_city_series(read_table(spark, data_dir, "readings"))
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 48 raw hourly readings from each city's latest fetch."""
    latest_fetch_rows = readings.build_latest_fetch_series(
        read_table(spark, data_dir, "readings")
    ).rows
    return get_latest_rows(latest_fetch_rows, ["fetch_id"], 48).select(
        *HOUR_KEY, "fetch_id", "recency", *MEASURES
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each stored target with its 24 preceding values, as input for sequence models."""
    targets = read_table(spark, data_dir, "feature_store").select(*HOUR_KEY, TARGET)
    windows = features.sequence_windows(Series.of(targets, ["city"]))
    return windows.select(*HOUR_KEY, "history", TARGET, "padded")


def impute_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the feature table from the same city, falling back to the column median."""
    return TrainingMatrix.of(read_table(spark, data_dir, "feature_store")).rows


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the imputed features to zero mean and unit variance, saving the scaler for reuse."""
    matrix = TrainingMatrix.of(read_table(spark, data_dir, "feature_store"))
    scaler_dir = Folder(spark, make_scratch_path(spark, "scaler"))
    Scaler.fit(matrix.rows, matrix.features).write(scaler_dir)
    return Scaler.read(scaler_dir).transform(matrix.rows)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature table row to train or test using a reproducible random split."""
    targets = read_table(spark, data_dir, "feature_store").select(*HOUR_KEY, TARGET)
    return Holdout.draw(targets).assign(targets)
