"""Streaming jobs for incoming fetches. Each row is a full fetch, so features need no state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions.levels import hazard_level
from hazecast.models.base import Predictor
from hazecast.operators.barriers import where_computed
from hazecast.operators.selection import keep_last_per_key
from hazecast.plans.deployment import Deployment
from hazecast.plans.forecasts import (
    get_earliest_alerts,
    summarize_forecasts,
    score_series,
)
from hazecast.plans.ingest import ingest_fetches
from hazecast.schemas import (
    DOUBLE,
    FEED_FETCHES_SCHEMA,
    FETCH_ORDER,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from hazecast.sources import payloads
from hazecast.sources.registry import only_supported
from hazecast.sources.stored import SnapshotTable, AppendOnlyTable
from hazecast.streaming.runner import Landing

ALERTS_SCHEMA = build_schema(
    fetch_id=LONG,
    alert_no=INT,
    city=STRING,
    time=TIMESTAMP_NTZ,
    prediction=DOUBLE,
    hazard_level=STRING,
)
CITY_STATUS_SCHEMA = build_schema(
    city=STRING,
    fetch_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    last_time=TIMESTAMP_NTZ,
    current_aqi=DOUBLE,
    hazard_level=STRING,
    max_aqi=DOUBLE,
)


def alert_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, path, ALERTS_SCHEMA, ["fetch_id", "alert_no"], dated_by="time"
    )


def status_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, CITY_STATUS_SCHEMA, ["city"])


def start_ingest(
    landing: Landing, registry: DataFrame, deployment: Deployment
) -> StreamingQuery:
    """Ingest new hourly rows from each fetch, including late arrivals, and log failed fetches."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_fetches(batch_df, registry, deployment)

    def start_query(source: Landing) -> StreamingQuery:
        return source.start(
            source.read(deployment.spark, FEED_FETCHES_SCHEMA),
            ingest_batch,
            deployment.home,
        )

    return landing.in_order(
        deployment.spark, FEED_FETCHES_SCHEMA, start_query, deployment.home
    )


def start_alerts(
    landing: Landing, registry: DataFrame, model: Predictor, alerts: AppendOnlyTable
) -> StreamingQuery:
    """Score each fetch and idempotently insert its earliest hazardous hours into ``alerts``."""

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        decoded = payloads.decode(only_supported(batch_df, registry))
        alerts.insert_absent(get_earliest_alerts(_score(decoded, model)))

    return landing.start(
        landing.read(alerts.spark, FEED_FETCHES_SCHEMA),
        write_alerts,
        alerts.folder.path,
    )


def start_status(
    landing: Landing, registry: DataFrame, model: Predictor, status: SnapshotTable
) -> StreamingQuery:
    """Upsert each city's ``status`` from its latest valid fetch, regardless of arrival order."""

    def upsert_status(batch_df: DataFrame, _: int) -> None:
        valid_df = where_computed(
            payloads.decode(only_supported(batch_df, registry)), "air IS NOT NULL"
        )
        summary_df = summarize_forecasts(
            _score(keep_last_per_key(valid_df, ["city"], FETCH_ORDER), model)
        )
        status.upsert(
            summary_df.withColumn("hazard_level", hazard_level("current_aqi")),
            FETCH_ORDER,
        )

    return landing.start(
        landing.read(status.spark, FEED_FETCHES_SCHEMA),
        upsert_status,
        status.folder.path,
    )


def _score(decoded: DataFrame, model: Predictor) -> DataFrame:
    return score_series(
        payloads.payload_series(payloads.explode_hourly_rows(decoded)), model
    )
