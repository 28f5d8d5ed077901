"""Streaming jobs over incoming readings, deduplicated to the first record per city and hour."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_trunc, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from hazecast.operators.profiles import exceedance_aggs
from hazecast.operators.selection import keep_last_per_key
from hazecast.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    HOUR_KEY,
    LONG,
    READINGS_SCHEMA,
    STRING,
    build_schema,
)
from hazecast.session import materialize
from hazecast.sources.stored import AppendOnlyTable
from hazecast.streaming.runner import Landing

# Readings that land more than this many days after their event time are dropped as late.
ALLOWED_LATENESS_DAYS = 7

DAILY_KEY = ["city", "reading_date"]
DAILY_TOTALS_SCHEMA = build_schema(
    city=STRING,
    reading_date=DATE,
    hours=LONG,
    known_hours=LONG,
    hazard_hours=LONG,
    total_aqi=DOUBLE,
    max_aqi=DOUBLE,
)


def deduplicate_readings(
    readings: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Emit the first on-time row per city and hour exactly once. Requires update output mode.

    ``dropDuplicates`` would keep an arbitrary row within a batch. An aggregation keeps the first,
    and partial aggregation before the shuffle prevents skew from heavily duplicated keys.

    Batches must arrive in landing order. State for an hour is then retained until landing time
    passes its allowed lateness. Forecast event times run ahead of landing time, so an event-time
    watermark alone would evict state too early. Landing time is therefore unioned in as a second,
    single-column input, and Spark uses the minimum of the two watermarks.
    """
    # The extra day covers daylight saving shifts in the cast.
    watermark_delay = f"{lateness_days + 1} days"
    value_columns = [
        name for name in readings.columns if name not in (*HOUR_KEY, *ARRIVAL_ORDER)
    ]
    on_time_df = readings.filter(
        f"time >= landed_at - INTERVAL {lateness_days} DAYS"
    ).select(
        col("time").cast("timestamp_ltz").alias("moment"),
        *HOUR_KEY,
        struct(*ARRIVAL_ORDER, *value_columns).alias("reading"),
    )
    landing_times_df = readings.select(date_trunc("hour", "landed_at").alias("moment"))
    watermarked_df = on_time_df.withWatermark("moment", watermark_delay).unionByName(
        landing_times_df.withWatermark("moment", watermark_delay),
        allowMissingColumns=True,
    )
    # In a stream this is the micro-batch timestamp, which is checkpointed and stable across replays.
    timestamped_df = watermarked_df.withColumn("batch_time", current_timestamp())
    aggregated_df = timestamped_df.groupBy("moment", *HOUR_KEY).agg(
        F.min("reading").alias("reading"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return aggregated_df.filter("is_new AND reading IS NOT NULL").select(
        *HOUR_KEY, "reading.*"
    )


def _start_query(
    landing: Landing,
    columns: Sequence[str],
    lateness_days: int,
    write_batch: Callable[[DataFrame, str], object],
    table: AppendOnlyTable,
) -> StreamingQuery:
    """Start a query that writes each deduplicated batch with an ID that is stable across replays."""

    def start_job(source: Landing) -> StreamingQuery:
        deduplicated_df = deduplicate_readings(
            source.read(table.spark, READINGS_SCHEMA).select(*columns), lateness_days
        )
        return source.start(
            deduplicated_df,
            lambda df, batch_id: write_batch(df, f"batch-{batch_id}"),
            table.folder.path,
        )

    return landing.in_order(table.spark, READINGS_SCHEMA, start_job, table.folder.path)


def open_readings_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, path, READINGS_SCHEMA, HOUR_KEY, dated_by="time")


def start_dedup(
    landing: Landing,
    output_table: AppendOnlyTable,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Start a query that appends the first on-time reading per city and hour to ``output_table``."""
    return _start_query(
        landing, READINGS_SCHEMA.names, lateness_days, output_table.append, output_table
    )


class DailyTotalsTable:
    """Running aggregates per city and day. Each update appends a row with a higher ``hours`` count."""

    def __init__(self, spark: SparkSession, path: str):
        self.updates = AppendOnlyTable(
            spark, path, DAILY_TOTALS_SCHEMA, DAILY_KEY, dated_by="reading_date"
        )

    def read(self) -> DataFrame:
        """Return the latest aggregates per city and day, including incomplete days."""
        return keep_last_per_key(self.updates.read(), DAILY_KEY, ["hours"]).selectExpr(
            *DAILY_KEY,
            "hours",
            "known_hours",
            "hazard_hours",
            "try_divide(total_aqi, known_hours) AS mean_aqi",
            "max_aqi",
        )

    def add(self, new_readings: DataFrame, write_id: str) -> None:
        """Merge previously uncounted readings into the totals, updating only the affected days."""
        grouped_by_day = new_readings.groupBy(
            "city", to_date("time").alias("reading_date")
        )
        increments_df = materialize(
            grouped_by_day.agg(
                *exceedance_aggs("us_aqi"),
                F.sum("us_aqi").alias("total_aqi"),
                F.max("us_aqi").alias("max_aqi"),
            )
        )
        dates = self.updates.dates_in(increments_df)
        if not dates:
            return
        current_df = keep_last_per_key(self.updates.read(dates), DAILY_KEY, ["hours"])
        combined_df = current_df.join(
            increments_df, DAILY_KEY, "left_semi"
        ).unionByName(increments_df)
        sum_exprs = (
            F.sum(c).alias(c)
            for c in ("hours", "known_hours", "hazard_hours", "total_aqi")
        )
        updated_df = combined_df.groupBy(*DAILY_KEY).agg(
            *sum_exprs, F.max("max_aqi").alias("max_aqi")
        )
        self.updates.append(updated_df, write_id)


def start_daily_exceedance(
    landing: Landing,
    daily_totals: DailyTotalsTable,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Start a query that incrementally updates ``daily_totals`` with hazardous hours per city."""
    columns = [*HOUR_KEY, *ARRIVAL_ORDER, "us_aqi"]
    return _start_query(
        landing, columns, lateness_days, daily_totals.add, daily_totals.updates
    )
