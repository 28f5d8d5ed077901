"""Validation and serving queries for forecast requests, city uploads and what-if observations."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.numbers import round_half_even
from hazecast.models.store import SavedModel
from hazecast.operators import validation
from hazecast.plans import serving
from hazecast.queries.inputs import HOURLY_MODEL, WHAT_IF_MODEL, load_linear
from hazecast.session import make_scratch_path
from hazecast.sources.csv_files import parse_uploaded_cities
from hazecast.sources.registry import look_up_cities
from hazecast.sources.tables import read_table, read_tables


def _build_forecast_service(
    spark: SparkSession, data_dir: str
) -> serving.ForecastService:
    model = SavedModel(HOURLY_MODEL, load_linear(spark, data_dir))
    return serving.ForecastService(
        *read_tables(spark, data_dir, "readings", "cities"), model
    )


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request with all of its validation errors."""
    validated_df = validation.validate_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    return validated_df.select(
        "request_id", "kind", "effective_hours", "errors", "valid"
    )


def resolve_request_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested city with its mention count, support status and coordinates."""
    requests_df, registry_df = read_tables(
        spark, data_dir, "forecast_requests", "cities"
    )
    return look_up_cities(
        validation.summarize_requested_cities(requests_df), registry_df
    )


def read_request_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's distinct cities in first-seen order, or its error."""
    return parse_uploaded_cities(read_table(spark, data_dir, "request_uploads")).drop(
        "uploaded_at"
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and out-of-range fields for each what-if observation."""
    validated_df = validation.add_validation_columns(
        read_table(spark, data_dir, "observations")
    )
    return validated_df.select(
        "observation_id", "missing_fields", "out_of_range_fields", "valid"
    )


def forecast_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly forecast with confidence bounds, or an error, per single-city request."""
    requests_df = read_table(spark, data_dir, "forecast_requests")
    return _build_forecast_service(spark, data_dir).answer_singles(requests_df)


def forecast_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch responses and return their results per request and city."""
    requests_df = read_table(spark, data_dir, "forecast_requests")
    return _build_forecast_service(spark, data_dir).answer_batches(
        requests_df, make_scratch_path(spark, "responses")
    )


def forecast_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day prediction, or an error, for each distinct city in each upload."""
    return _build_forecast_service(spark, data_dir).answer_uploads(
        read_table(spark, data_dir, "request_uploads")
    )


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid observation with the what-if model."""
    model = load_linear(spark, data_dir, WHAT_IF_MODEL)
    scored_df = serving.score_observations(
        read_table(spark, data_dir, "observations"), model
    )
    predicted_aqi = round_half_even("prediction", 2).alias("predicted_aqi")
    return scored_df.select("observation_id", "valid", predicted_aqi, "hazard_level")
