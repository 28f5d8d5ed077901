"""Validation of forecast requests and what-if observations. Errors are returned as columns, not raised."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, size

# Forecast request defaults and limits.
DEFAULT_FORECAST_HOURS = 72
MAX_FORECAST_HOURS = 168
MAX_BATCH_CITIES = 25


class FieldSpec(NamedTuple):
    required: bool
    limits: str | None = None


# The requested cities as an array, read from `city` or `cities` depending on the request kind.
REQUESTED_CITIES_SQL = (
    "CASE kind WHEN 'single' THEN array(city) WHEN 'batch' THEN cities END"
)

# Validation rules for each observation field, in schema order.
OBSERVATION_FIELDS = {
    "pm2_5": FieldSpec(required=True, limits=">= 0"),
    "pm10": FieldSpec(required=True, limits=">= 0"),
    "temperature_2m": FieldSpec(required=False),
    "relative_humidity_2m": FieldSpec(required=False, limits="BETWEEN 0 AND 100"),
    "wind_speed_10m": FieldSpec(required=False, limits=">= 0"),
    "hour": FieldSpec(required=True, limits="BETWEEN 0 AND 23"),
    "day_of_week": FieldSpec(required=True, limits="BETWEEN 0 AND 6"),
}


def _get_matching_condition_names(conditions: Mapping[str, str]) -> Column:
    names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"filter(array({names_sql}), name -> name IS NOT NULL)")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``effective_hours``, ``errors`` and ``valid``."""
    error_conditions = {
        "city_missing": "kind = 'single' AND city IS NULL",
        "cities_missing": "kind = 'batch' AND cities IS NULL",
        "city_count": f"kind = 'batch' AND array_size(cities) NOT BETWEEN 1 AND {MAX_BATCH_CITIES}",
        "null_city": "kind = 'batch' AND exists(cities, entry -> entry IS NULL)",
        "hours_range": f"effective_hours NOT BETWEEN 1 AND {MAX_FORECAST_HOURS}",
    }
    return (
        requests.distinct()
        .withColumn(
            "effective_hours", coalesce("forecast_hours", lit(DEFAULT_FORECAST_HOURS))
        )
        .withColumn("errors", _get_matching_condition_names(error_conditions))
        .withColumn("valid", size("errors") == 0)
    )


def summarize_requested_cities(requests: DataFrame) -> DataFrame:
    """Return each raw city name's mention count and first request time across distinct requests."""
    mentions_df = requests.distinct().selectExpr(
        f"explode({REQUESTED_CITIES_SQL}) AS city", "requested_at"
    )
    return (
        mentions_df.dropna(subset="city")
        .groupBy("city")
        .agg(
            count("*").alias("mentions"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )


def add_validation_columns(observations: DataFrame) -> DataFrame:
    """Add ``missing_fields``, ``out_of_range_fields`` and ``valid``."""
    fields = OBSERVATION_FIELDS.items()
    missing = {name: f"{name} IS NULL" for name, field in fields if field.required}
    out_of_range = {
        name: f"({name} {field.limits}) IS FALSE"
        for name, field in fields
        if field.limits
    }
    return observations.withColumns(
        {
            "missing_fields": _get_matching_condition_names(missing),
            "out_of_range_fields": _get_matching_condition_names(out_of_range),
            "valid": ~expr(" OR ".join([*missing.values(), *out_of_range.values()])),
        }
    )


def split_observations(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into valid and rejected DataFrames, both with the validation columns."""
    validated_df = add_validation_columns(observations)
    return validated_df.filter("valid"), validated_df.filter("NOT valid")
