"""Ingestion queries for feed requests, payloads, CSV files and their target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hazecast.plans import ingest
from hazecast.plans.deployment import Deployment
from hazecast.schemas import AIR_MEASURES, FEATURE_STORE_SCHEMA, LONG, MEASURES
from hazecast.session import make_scratch_path
from hazecast.sources import csv_files, feeds, payloads
from hazecast.sources.stored import FeatureStore
from hazecast.sources.tables import read_table, read_tables


def create_seeded_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a deployment seeded with a copy of the feature table, leaving the source unchanged."""
    deployment = Deployment.fresh(spark)
    deployment.store.append(read_table(spark, data_dir, "feature_store"))
    return deployment


def plan_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed requests that one ingest run needs for every registered city."""
    return feeds.plan_requests(read_table(spark, data_dir, "cities"))


def decode_air_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid air quality payloads into typed hourly rows."""
    decoded = payloads.decode(read_table(spark, data_dir, "feed_fetches"))
    return payloads.explode_hourly_rows(decoded, ["air"]).select(
        "fetch_id", "time", "city", *AIR_MEASURES
    )


def join_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetch's hourly air readings to its weather, which is null if that feed failed."""
    decoded = payloads.decode(read_table(spark, data_dir, "feed_fetches"))
    return payloads.explode_hourly_rows(decoded).select(
        "fetch_id", "time", "city", *MEASURES
    )


def classify_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch can be ingested, and the status of each of its payloads."""
    classified = ingest.classify(
        *read_tables(spark, data_dir, "feed_fetches", "cities")
    )
    return classified.select(
        "fetch_id", "city", "city_known", "air_status", "weather_status", "succeeded"
    )


def ingest_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all fetches and return the resulting feature table."""
    deployment = create_seeded_deployment(spark, data_dir)
    ingest.ingest(*read_tables(spark, data_dir, "feed_fetches", "cities"), deployment)
    return deployment.store.read()


def backfill_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-day backfill and return the rows added to the feature table."""
    deployment = create_seeded_deployment(spark, data_dir)
    fetches, registry = read_tables(spark, data_dir, "feed_fetches", "cities")
    return ingest.backfill(fetches, registry, deployment).added


def ingest_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempted, successful and failed cities and the store's row count per daily run."""
    tables = read_tables(spark, data_dir, "feed_fetches", "cities", "feature_store")
    return ingest.summarize_daily_outcomes(*tables)


def import_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from all CSV feature files, matching columns by name."""
    files = read_table(spark, data_dir, "feature_files")
    records = ingest.import_files(files, make_scratch_path(spark, "rejects"))
    return records.select("file_id", "record_no", *FEATURE_STORE_SCHEMA.names)


def rejected_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV feature records rejected on import, with their rejection reasons."""
    records = csv_files.parse_feature_records(
        read_table(spark, data_dir, "feature_files")
    )
    return records.filter("problem IS NOT NULL").select(
        *ingest.REJECTED_RECORDS_SCHEMA.names
    )


def append_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all CSV files and return the feature table, with each new row's source ``file_id``."""
    lineage_schema = StructType(list(FEATURE_STORE_SCHEMA)).add("file_id", LONG)
    store = FeatureStore(spark, make_scratch_path(spark, "features"), lineage_schema)
    existing_rows, files = read_tables(
        spark, data_dir, "feature_store", "feature_files"
    )
    store.append(existing_rows.withColumn("file_id", lit(None)))
    ingest.append_files(files, store, make_scratch_path(spark, "rejects"))
    return store.read()
