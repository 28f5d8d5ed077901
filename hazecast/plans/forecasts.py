"""Forecast scoring and publishing: city status, alerts, health advisories and JSON documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
)

from hazecast.functions.advice import get_advice_band, get_advice_items
from hazecast.functions.levels import (
    ALERT_THRESHOLD,
    category,
    get_category_color,
    hazard_level,
    compute_prediction_bounds,
)
from hazecast.functions.numbers import round_half_even
from hazecast.functions.times import minute_text, timestamp_ntz_literal
from hazecast.models.base import Predictor
from hazecast.models.scoring import score
from hazecast.operators.barriers import where_computed
from hazecast.operators.features import build_features
from hazecast.operators.readings import build_latest_fetch_series
from hazecast.operators.selection import get_top_n_per_group
from hazecast.operators.series import Series
from hazecast.operators.validation import DEFAULT_FORECAST_HOURS
from hazecast.schemas import FEATURE_STORE_SCHEMA, HOUR_KEY
from hazecast.session import materialize
from hazecast.sources import exports

ALERTS_PER_FORECAST = 5

# Grouping by fetch as well as city reuses the partitioning of the feature windows.
FORECAST_KEY = ("fetch_id", "city", "fetched_at")


def score_series(fetch_series: Series, model: Predictor) -> DataFrame:
    """Compute features, ``prediction`` and ``hazard_level`` for every hour of every fetch."""
    return score(build_features(fetch_series), model)


def get_latest_forecasts(readings_df: DataFrame, model: Predictor) -> DataFrame:
    """Return hourly predictions for each city's latest fetch. Older fetches are never scored."""
    return score_series(build_latest_fetch_series(readings_df), model)


def summarize_forecasts(scored_df: DataFrame) -> DataFrame:
    """Compute hour counts and AQI statistics per forecast. ``current_aqi`` uses the last hour."""
    return scored_df.groupBy(*FORECAST_KEY).agg(
        count("*").alias("hours"),
        count_if(col("prediction") >= ALERT_THRESHOLD).alias("alert_hours"),
        F.min("prediction").alias("min_aqi"),
        avg("prediction").alias("avg_aqi"),
        F.max("prediction").alias("max_aqi"),
        max_by("prediction", "time").alias("current_aqi"),
        F.max("time").alias("last_time"),
    )


def build_city_status(latest_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Build one dashboard row per registered city, including cities without a forecast."""
    summary_df = registry_df.select("city").join(
        summarize_forecasts(latest_df), "city", "left"
    )
    return summary_df.fillna(0, ["hours", "alert_hours"]).select(
        "city",
        "hours",
        "alert_hours",
        "min_aqi",
        "avg_aqi",
        "max_aqi",
        "current_aqi",
        minute_text("last_time").alias("last_updated"),
        category("current_aqi").alias("category"),
        get_category_color("current_aqi").alias("color"),
    )


def get_earliest_alerts(
    scored_df: DataFrame, max_alerts: int = ALERTS_PER_FORECAST
) -> DataFrame:
    """Return each forecast's first hours at or above the alert threshold, with ``alert_no``."""
    alerts_df = where_computed(scored_df, f"prediction >= {ALERT_THRESHOLD}")
    return get_top_n_per_group(
        alerts_df, ["fetch_id"], ["time"], max_alerts, "alert_no"
    )


def build_health_advisories(latest_df: DataFrame) -> DataFrame:
    """Return three health recommendations per city, based on its current AQI."""
    current_df = summarize_forecasts(latest_df).withColumn(
        "band", get_advice_band("current_aqi")
    )
    advisories_df = current_df.select("*", inline(get_advice_items("band")))
    return advisories_df.select(
        "city", "item_no", "current_aqi", "band", "title", "advice"
    )


def collect_hourly_predictions(
    scored_df: DataFrame, hours: int, keys: Sequence[str] = FORECAST_KEY
) -> DataFrame:
    """Collect each forecast's first ``hours`` into ``predictions``, rounded to two decimals."""
    bounds = compute_prediction_bounds("prediction")
    prediction_struct = struct(
        col("time").alias("timestamp"),
        round_half_even("prediction", 2).alias("predicted_aqi"),
        "hazard_level",
        *(round_half_even(bound, 2).alias(name) for name, bound in bounds.items()),
    )
    horizon_df = get_top_n_per_group(scored_df, ["fetch_id"], ["time"], hours)
    return horizon_df.groupBy(*keys).agg(
        sort_array(collect_list(prediction_struct)).alias("predictions")
    )


def current_aqi_columns() -> dict[str, Column]:
    """Return columns for the last AQI in ``predictions`` and its hazard level.

    The hazard level is derived from the rounded, published value.
    """
    current_aqi = try_element_at("predictions", lit(-1))["predicted_aqi"]
    return {
        "current_aqi": current_aqi,
        "current_hazard_level": hazard_level(current_aqi),
    }


def publish_documents(
    latest_df: DataFrame,
    path: str,
    model_name: str,
    generated_at: datetime,
    hours: int = DEFAULT_FORECAST_HOURS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write one nested JSON document per city, then read the documents back.

    Predictions start at ``as_of`` if given, otherwise at the fetch's first hour (in the past).
    """
    if as_of:
        latest_df = latest_df.filter(col("time") >= timestamp_ntz_literal(as_of))
    documents_df = collect_hourly_predictions(latest_df, hours).select(
        "city",
        *(column.alias(name) for name, column in current_aqi_columns().items()),
        "predictions",
        lit(model_name).alias("model_name"),
        timestamp_ntz_literal(generated_at).alias("generated_at"),
    )
    exports.write_json(documents_df, path)
    return exports.read_json(latest_df.sparkSession, path, documents_df.schema)


def export_predictions(latest_df: DataFrame, path: str) -> DataFrame:
    """Write features and predictions as CSV, sorted by city and time, and read them back."""
    # Materialize first: the sort samples its input, which would otherwise score every row twice.
    export_df = materialize(
        latest_df.select(*FEATURE_STORE_SCHEMA.names, "prediction", "hazard_level")
    )
    exports.write_csv(export_df, path, HOUR_KEY)
    return exports.read_csv(
        latest_df.sparkSession, path, export_df.schema, required_text=["city"]
    )
