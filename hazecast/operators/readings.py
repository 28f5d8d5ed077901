"""Deduplicate overlapping readings into per-fetch or per-city time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from hazecast.operators.selection import keep_first_per_key, keep_last_per_key
from hazecast.operators.series import Series
from hazecast.operators.skew import MAX_BROADCAST_IDS, HotGroups, salted_join
from hazecast.schemas import ARRIVAL_ORDER, FETCH_ORDER, HOUR_KEY, MEASURES
from hazecast.session import materialize

# Upper bound on a city's distinct hours: the smaller of its row count and its time span in hours.
_DISTINCT_HOURS_BOUND = "least(count(*), timestampdiff(HOUR, min(time), max(time)) + 1)"


def deduplicate_by_city_hour(
    readings: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Keep the earliest-arriving row per city and hour, counting all arrivals in ``deliveries``."""
    df = readings.select(*HOUR_KEY, "fetch_id", "fetched_at", "landed_at", *measures)
    deduplicated_df = keep_first_per_key(
        df, HOUR_KEY, ARRIVAL_ORDER, deliveries=count("*")
    )
    return deduplicated_df.select(*df.columns, "deliveries")


def build_city_series(
    readings: DataFrame, measures: tuple[str, ...] = MEASURES
) -> Series:
    """Build one series per city from the earliest-arriving reading for each hour."""
    hot = HotGroups.measure(readings, ["city"], _DISTINCT_HOURS_BOUND)
    return Series.of(
        deduplicate_by_city_hour(readings, measures).select(*HOUR_KEY, *measures), hot
    )


def deduplicate_by_fetch_hour(readings: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` for each fetch and hour, dropping duplicate deliveries."""
    return readings.select("fetch_id", "time", *columns).distinct()


def build_fetch_catalog(readings: DataFrame) -> DataFrame:
    """Return one row per fetch: ``fetch_id, city, fetched_at, fetch_rows``."""
    return readings.groupBy("fetch_id", "city", "fetched_at").agg(
        count("*").alias("fetch_rows")
    )


def build_fetch_series(readings: DataFrame, fetches: DataFrame | None = None) -> Series:
    """Build a deduplicated series per fetch, optionally only for the catalog rows in ``fetches``."""
    if fetches is None:
        return Series.of(readings, ["fetch_id"], drop_copies=True)
    fetches = materialize(fetches.select("fetch_id", "fetch_rows"))
    hot = HotGroups.measure(fetches, ["fetch_id"], "sum(fetch_rows)")
    fetch_ids_df = fetches.select("fetch_id")
    if hot.groups <= MAX_BROADCAST_IDS:
        filtered_df = readings.join(broadcast(fetch_ids_df), "fetch_id", "left_semi")
    else:
        filtered_df = salted_join(readings, fetch_ids_df, hot, ["time"], "left_semi")
    return Series.of(filtered_df, hot, drop_copies=True)


def build_latest_fetch_series(readings: DataFrame) -> Series:
    """Build a deduplicated series for each city's most recently requested fetch."""
    return build_fetch_series(
        readings,
        keep_last_per_key(build_fetch_catalog(readings), ["city"], FETCH_ORDER),
    )
