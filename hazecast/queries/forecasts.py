"""Queries that score data with the deployed models and publish the forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.levels import category, compute_prediction_bounds
from hazecast.functions.numbers import round_half_even
from hazecast.functions.times import short_label
from hazecast.models.scoring import score_history
from hazecast.operators.readings import build_fetch_series
from hazecast.plans import forecasts
from hazecast.queries.inputs import HOURLY_MODEL, load_forest, load_linear
from hazecast.schemas import HOUR_KEY
from hazecast.session import make_scratch_path
from hazecast.sources.tables import read_table


def _load_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_linear(spark, data_dir)
    return forecasts.get_latest_forecasts(
        read_table(spark, data_dir, "readings"), model
    )


def score_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, hazard level and confidence bounds for each fetch and hour."""
    model = load_linear(spark, data_dir)
    scored = forecasts.score_series(
        build_fetch_series(read_table(spark, data_dir, "readings")), model
    )
    predictions = scored.select(
        "fetch_id", "time", "city", "prediction", "hazard_level"
    )
    return predictions.withColumns(compute_prediction_bounds("prediction"))


def score_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with the linear model, adding the hazard level and AQI category."""
    model = load_linear(spark, data_dir)
    scored = score_history(read_table(spark, data_dir, "feature_store"), model)
    return scored.withColumn("category", category("prediction"))


def score_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction and hazard level for every row of the feature table."""
    model = load_forest(spark, data_dir)
    scored = score_history(read_table(spark, data_dir, "feature_store"), model)
    return scored.select(*HOUR_KEY, "prediction", "hazard_level")


def first_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's first five hours with predicted AQI >= 100, and their hazard levels."""
    alerts = forecasts.get_earliest_alerts(_load_latest_forecasts(spark, data_dir))
    time_label = short_label("time").alias("time_label")
    formatted = alerts.select(
        "city", "alert_no", "time", time_label, "prediction", "hazard_level"
    )
    return formatted.withColumns(compute_prediction_bounds("prediction"))


def dashboard_city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered city's current AQI, category, color and forecast range."""
    registry = read_table(spark, data_dir, "cities")
    return forecasts.build_city_status(
        _load_latest_forecasts(spark, data_dir), registry
    )


def health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three health advisories per city, based on its current predicted AQI."""
    return forecasts.build_health_advisories(_load_latest_forecasts(spark, data_dir))


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON document per city, timestamped with the latest ``landed_at``."""
    [(max_landed_at,)] = (
        read_table(spark, data_dir, "readings").agg(F.max("landed_at")).collect()
    )
    latest_forecasts = _load_latest_forecasts(spark, data_dir)
    path = make_scratch_path(spark, "documents")
    return forecasts.publish_documents(
        latest_forecasts, path, HOURLY_MODEL, max_landed_at
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each city's latest forecast to CSV and read it back as a report table."""
    path = make_scratch_path(spark, "predictions")
    exported = forecasts.export_predictions(
        _load_latest_forecasts(spark, data_dir), path
    )
    rounded_aqi = round_half_even("prediction", 1).alias("predicted_aqi")
    return exported.select(
        *HOUR_KEY, "pm2_5", "us_aqi", "prediction", rounded_aqi, "hazard_level"
    )
