"""Streaming queries that use an input table as the landing directory and run until caught up."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans.deployment import Deployment
from hazecast.queries.inputs import load_linear
from hazecast.schemas import HOUR_KEY, MEASURES
from hazecast.session import make_scratch_path
from hazecast.sources.tables import stream_source_glob, read_table
from hazecast.streaming import fetches, readings
from hazecast.streaming.runner import Landing


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetch stream into an empty feature table and return the result."""
    landing = Landing(stream_source_glob(data_dir, "feed_fetches"))
    deployment = Deployment.fresh(spark)
    registry_df = read_table(spark, data_dir, "cities")
    fetches.start_ingest(landing, registry_df, deployment).awaitTermination()
    return deployment.store.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated alerts for the earliest hazardous hours of each streamed fetch."""
    landing = Landing(stream_source_glob(data_dir, "feed_fetches"))
    registry_df = read_table(spark, data_dir, "cities")
    model = load_linear(spark, data_dir)
    alert_table = fetches.alert_table(spark, make_scratch_path(spark, "alerts"))
    fetches.start_alerts(landing, registry_df, model, alert_table).awaitTermination()
    return alert_table.read()


def stream_city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current predicted AQI after processing all available fetches."""
    landing = Landing(stream_source_glob(data_dir, "feed_fetches"))
    registry_df = read_table(spark, data_dir, "cities")
    model = load_linear(spark, data_dir)
    status_table = fetches.status_table(spark, make_scratch_path(spark, "status"))
    fetches.start_status(landing, registry_df, model, status_table).awaitTermination()
    return status_table.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop late readings and deduplicate the stream, keeping the first arrival per city and hour."""
    landing = Landing(stream_source_glob(data_dir, "readings"))
    readings_table = readings.open_readings_table(
        spark, make_scratch_path(spark, "readings")
    )
    readings.start_dedup(landing, readings_table).awaitTermination()
    return readings_table.read().select(
        *HOUR_KEY, "fetch_id", "fetched_at", "landed_at", *MEASURES
    )


def stream_daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hazardous hours per city and day in the readings stream."""
    landing = Landing(stream_source_glob(data_dir, "readings"))
    daily_table = readings.DailyTotalsTable(spark, make_scratch_path(spark, "daily"))
    readings.start_daily_exceedance(landing, daily_table).awaitTermination()
    return daily_table.read()
