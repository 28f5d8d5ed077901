"""Batch ingestion of raw feed payloads into the feature store for all cities."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from hazecast.functions.times import utc_now
from hazecast.operators.features import build_features
from hazecast.operators.selection import union_by_name
from hazecast.operators.series import Series
from hazecast.plans.deployment import Deployment
from hazecast.schemas import (
    AIR_MEASURES,
    ARRIVAL_ORDER,
    HOUR_KEY,
    INT,
    LONG,
    TARGET,
    STRING,
    build_schema,
)
from hazecast.session import (
    run_concurrently,
    kept_on_disk,
    materialize,
    create_small_df,
    repartition_across_cores,
)
from hazecast.sources import feeds, payloads
from hazecast.sources.csv_files import parse_feature_records
from hazecast.sources.registry import look_up_cities
from hazecast.sources.stored import FeatureStore, AppendOnlyTable

log = logging.getLogger(__name__)

BACKFILL_DAYS = 2

_MAX_REPORTED_FAILURES = 1000

REJECTED_RECORDS_SCHEMA = build_schema(
    file_id=LONG, record_no=INT, record=STRING, problem=STRING
)


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingest run: per-city outcomes (``cities``) and inserted rows (``added``).

    ``cities`` has the columns ``city, succeeded, error, fetched_rows``, where ``fetched_rows``
    is the number of usable hourly rows.
    """

    cities: DataFrame
    added: DataFrame
    store: FeatureStore

    @cached_property
    def summary(self) -> dict:
        """Total, successful and failed city counts, plus inserted and total stored row counts.

        ``failed_cities`` is limited to the first 1,000 names; see ``cities`` for the full list.
        """
        counts_df = self.cities.agg(*_outcome_count_columns())
        failed_df = self.cities.filter("NOT succeeded")
        failed_df = (
            failed_df.select("city").orderBy("city").limit(_MAX_REPORTED_FAILURES)
        )
        [city_counts], failed_rows, rows_added, total_rows = run_concurrently(
            self.store.spark,
            [
                counts_df.collect,
                failed_df.collect,
                self.added.count,
                lambda: self.store.read().count(),
            ],
        )
        row_counts = {"rows_added": rows_added, "total_rows": total_rows}
        return (
            city_counts.asDict()
            | {"failed_cities": [city for (city,) in failed_rows]}
            | row_counts
        )

    def by_city(self) -> DataFrame:
        """Return each city's outcome, inserted row count, current stored row count and mean AQI."""
        added_counts_df = self.added.groupBy("city").agg(count("*").alias("added_rows"))
        store_aggs = count("*").alias("stored_rows"), avg(TARGET).alias("mean_aqi")
        store_stats_df = self.store.read().groupBy("city").agg(*store_aggs)
        report_df = self.cities.join(added_counts_df, "city", "left").join(
            store_stats_df, "city", "left"
        )
        # Materialize: in one plan, Spark would treat store scans from different times as identical.
        return materialize(
            report_df.drop("succeeded").fillna(0, ["added_rows", "stored_rows"])
        )


def _outcome_count_columns() -> list[Column]:
    return [
        count("*").alias("total_cities"),
        count_if("succeeded").alias("successful"),
        count_if(~col("succeeded")).alias("failed"),
    ]


def classify(fetches_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return decoded fetches with ``city_known``, ``succeeded`` and a failure ``reason``.

    A fetch succeeds if it has a registered city and a valid air quality payload. An invalid
    weather payload only produces nulls. ``fetches_df`` may be raw or already decoded.
    """
    decoded = (
        payloads.decode(fetches_df) if "air_json" in fetches_df.columns else fetches_df
    )
    enriched_df = look_up_cities(decoded, registry_df).drop("latitude", "longitude")
    return enriched_df.withColumnRenamed("supported", "city_known").selectExpr(
        "*",
        "city_known AND air IS NOT NULL AS succeeded",
        "if(city_known, nullif(air_status, 'ok'), 'unsupported_city') AS reason",
    )


def build_fetch_features(decoded: DataFrame, past_days: int | None = None) -> DataFrame:
    """Build features independently for each decoded fetch.

    If ``past_days`` is set, only the fetch date and that many preceding days are used. The filter
    is applied first so that later forecast values cannot leak in through gap filling.
    """
    hourly_df = _filter_lookback_window(
        payloads.explode_hourly_rows(decoded), past_days
    )
    return build_features(payloads.payload_series(hourly_df))


def _filter_lookback_window(hours: DataFrame, past_days: int | None) -> DataFrame:
    if past_days is None:
        return hours
    return hours.filter(date_diff("fetched_at", "time").between(0, past_days))


def _build_features_for_hours(
    hours: DataFrame, decoded: DataFrame, past_days: int | None
) -> DataFrame:
    """Return the ``build_fetch_features`` rows matching ``hours`` on ``fetch_id`` and ``time``.

    Timestamps are collected into one array per fetch so that both joins reuse the partitioning
    of the features. Adding ``time`` to the join key would shuffle the features.
    """
    times_agg = sort_array(collect_list("time")).alias("times")
    requested_df = materialize(
        hours.groupBy(col("fetch_id").alias("wanted_id")).agg(times_agg)
    )
    # A null-safe join cannot reuse that partitioning, so use it only if a fetch ID is null.
    equality_op = "=" if requested_df.filter("wanted_id IS NULL").isEmpty() else "<=>"
    same_fetch = expr(f"fetch_id {equality_op} wanted_id")
    # A hash join on just the IDs avoids sorting the payloads. The features end up sorted by fetch.
    fetch_ids_df = requested_df.select("wanted_id").hint("shuffle_hash")
    features_df = build_fetch_features(
        repartition_across_cores(decoded, "fetch_id").join(fetch_ids_df, same_fetch),
        past_days,
    )
    is_requested = same_fetch & array_contains("times", col("time"))
    return features_df.join(requested_df.hint("merge"), is_requested).select(
        *features_df.columns
    )


def ingest_fetches(
    fetches_df: DataFrame,
    registry_df: DataFrame,
    deployment: Deployment,
    past_days: int | None = None,
) -> IngestResult:
    """Insert new hourly rows from successful fetches and log failed fetches with their reason.

    Existing rows are never overwritten, and new rows are deduplicated by earliest arrival.
    Rerunning with the same fetches is idempotent, even after an interruption at any point.
    """
    store = deployment.store
    with kept_on_disk(payloads.decode(fetches_df)) as decoded:
        # Drop the measurements so that they are not shuffled if the registry join needs a shuffle.
        metadata_df = decoded.drop("weather").withColumn(
            "air", col("air").dropFields(*AIR_MEASURES)
        )
        # Repartition to avoid skew: a shuffle join puts all rows of a high-volume city in one task.
        # Without a shuffle join, no data moves.
        classified_df = materialize(
            repartition_across_cores(classify(metadata_df, registry_df), "fetch_id")
        )
        hourly_df = classified_df.filter("succeeded").withColumn(
            "time", explode("air.time")
        )
        hourly_df = _filter_lookback_window(hourly_df, past_days)
        feature_builder = partial(
            _build_features_for_hours, decoded=decoded, past_days=past_days
        )
        added_df, _ = run_concurrently(
            deployment.spark,
            [
                lambda: store.offer(
                    hourly_df, ARRIVAL_ORDER, store.dates_in(hourly_df), feature_builder
                ),
                lambda: deployment.failures.insert_absent(
                    classified_df.filter("NOT succeeded")
                ),
            ],
        )
    outcomes_df = classified_df.groupBy("city").agg(
        expr("bool_or(succeeded) AS succeeded"),
        expr("if(bool_or(succeeded), NULL, min(reason)) AS error"),
        expr("sum(if(succeeded, size(array_distinct(air.time)), 0)) AS fetched_rows"),
    )
    return IngestResult(outcomes_df, added_df, store)


def ingest(
    fetches_df: DataFrame,
    registry_df: DataFrame,
    deployment: Deployment,
    cities: Sequence[str] | None = None,
    past_days: int | None = None,
) -> IngestResult:
    """Ingest all cities or only ``cities``. A requested city with no fetch is marked as failed."""
    if cities is not None:
        fetches_df = fetches_df.filter(col("city").isin(list(cities)))
    result = ingest_fetches(fetches_df, registry_df, deployment, past_days)
    if cities is not None:
        requested_df = create_small_df(
            deployment.spark, zip(set(cities)), "city string"
        )
        result = _merge_city_outcomes(
            requested_df.withColumn("refusal", lit(None)), result
        )
    log.info("Ingest finished: %s", result.summary)
    return result


def fetch_and_ingest(
    cities: DataFrame | Sequence[str],
    registry_df: DataFrame,
    source: feeds.FeedSource,
    deployment: Deployment,
    past_days: int = feeds.MAX_PAST_DAYS,
    forecast_days: int = feeds.FORECAST_DAYS,
    now: Callable[[], datetime] = utc_now,
) -> IngestResult:
    """Fetch and ingest payloads from ``source`` for each registered city in ``cities``.

    A city that is unregistered or whose air quality request fails is marked as failed without
    affecting the others.
    """
    if not isinstance(cities, DataFrame):
        cities = create_small_df(deployment.spark, zip(cities), "city string")
    city_lookup_df = look_up_cities(cities.select("city").distinct(), registry_df)
    requests_df = feeds.plan_requests(
        city_lookup_df.filter("supported"), past_days, forecast_days
    )
    responses_df = materialize(feeds.collect_payloads(requests_df, source))
    request_status_df = city_lookup_df.join(
        responses_df.filter("feed = 'air'").select("city", "error"), "city", "left"
    )
    requested_df = request_status_df.selectExpr(
        "city", "if(supported, error, 'unsupported_city') AS refusal"
    )
    fetches_df = feeds.payloads_to_fetches(responses_df, now(), for_decoding=True)
    ingest_result = ingest_fetches(fetches_df, registry_df, deployment)
    result = _merge_city_outcomes(requested_df, ingest_result)
    log.info("Ingest finished: %s", result.summary)
    return result


def _merge_city_outcomes(requested_df: DataFrame, result: IngestResult) -> IngestResult:
    """Return ``result`` with one outcome per requested city.

    A request error (``refusal``) takes precedence over an ingest error.
    """
    outcomes_df = requested_df.join(result.cities, "city", "left").selectExpr(
        "city",
        "succeeded IS TRUE AS succeeded",
        "coalesce(refusal, nvl2(succeeded, error, 'not_found')) AS error",
        "coalesce(fetched_rows, 0) AS fetched_rows",
    )
    return replace(result, cities=materialize(outcomes_df))


def backfill(
    fetches_df: DataFrame,
    registry_df: DataFrame,
    deployment: Deployment,
    days: int = BACKFILL_DAYS,
    city: str | None = None,
) -> IngestResult:
    """Ingest only each fetch date and the preceding ``days``, so later forecasts are not stored."""
    return ingest(
        fetches_df, registry_df, deployment, None if city is None else [city], days
    )


def import_files(files_df: DataFrame, rejects_path: str) -> DataFrame:
    """Return valid records from CSV feature files and write invalid ones to the rejects table."""
    records_df = materialize(
        parse_feature_records(files_df).withColumn(
            "record", expr("nvl2(problem, record, NULL)")
        )
    )
    rejects_table = AppendOnlyTable(
        files_df.sparkSession,
        rejects_path,
        REJECTED_RECORDS_SCHEMA,
        ["file_id", "record_no"],
    )
    rejects_table.insert_absent(records_df.filter("problem IS NOT NULL"))
    return records_df.filter("problem IS NULL").drop("record", "problem")


def append_files(
    files_df: DataFrame, store: FeatureStore, rejects_path: str
) -> DataFrame:
    """Insert and return new hourly rows from CSV feature files. Older files take precedence."""
    return store.offer(
        import_files(files_df, rejects_path), ["written_at", "file_id", "record_no"]
    )


def summarize_daily_outcomes(
    fetches_df: DataFrame, registry_df: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Summarize city outcomes and the store's cumulative row count for each landing date.

    Each city-hour is counted from the date it first arrived, so ingestion need not be replayed.
    """
    classified_df = classify(fetches_df, registry_df).selectExpr(
        "to_date(landed_at) AS run_date", "city", "succeeded", "air.time AS times"
    )
    classified_df = materialize(classified_df)
    failed_cities = sort_array(collect_list(when(~col("succeeded"), col("city"))))
    runs_df = (
        classified_df.groupBy("run_date", "city")
        .agg(bool_or("succeeded").alias("succeeded"))
        .groupBy("run_date")
        .agg(*_outcome_count_columns(), failed_cities.alias("failed_cities"))
    )
    succeeded_df = classified_df.filter("succeeded")
    incoming_df = succeeded_df.select(
        "run_date", "city", explode("times").alias("time")
    )
    # Rows already in the store get a null run date, which sorts before every run.
    first_run_date = expr(
        "if(count(run_date) = count(*), min(run_date), NULL) AS run_date"
    )
    first_seen_df = (
        union_by_name([incoming_df, store_df.select(*HOUR_KEY)])
        .groupBy(*HOUR_KEY)
        .agg(first_run_date)
    )
    daily_df = runs_df.join(
        first_seen_df.groupBy("run_date").count(), "run_date", "full"
    )
    cumulative_df = (
        Series.daily(daily_df, "run_date").totals(hours="coalesce(count, 0)").rows
    )
    report_df = cumulative_df.dropna(subset="run_date")
    return report_df.select(*runs_df.columns, col("hours_so_far").alias("total_rows"))
