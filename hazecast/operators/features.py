"""Model feature engineering: calendar and trend features, target, what-if features and sequences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullifzero, size
from pyspark.sql.types import NumericType

from hazecast.functions.times import extract_calendar_features
from hazecast.functions.trailing import history, mean, rolling_mean_diff, previous_value
from hazecast.operators.series import Series
from hazecast.schemas import (
    AIR_MEASURES,
    HOUR_KEY,
    MEASURES,
    TARGET,
    TREND_FEATURES,
    WEATHER_MEASURES,
)

# Source columns for the target, in priority order.
TARGET_SOURCES = ("us_aqi", "european_aqi", "pm2_5")

# What-if features: rolling means map to (measure, window size in rows), lags to their measure.
SHORT_ROLLING_MEANS = {
    "pm2_5_roll_3h": ("pm2_5", 3),
    "pm2_5_roll_6h": ("pm2_5", 6),
    "pm10_roll_3h": ("pm10", 3),
    "pm10_roll_6h": ("pm10", 6),
    "temp_roll_6h": ("temperature_2m", 6),
    "humidity_roll_6h": ("relative_humidity_2m", 6),
}
SHORT_LAGS = {"pm2_5_lag_1h": "pm2_5", "pm10_lag_1h": "pm10"}
WHAT_IF_FEATURES = (*MEASURES, "hour", "day_of_week", *SHORT_ROLLING_MEANS, *SHORT_LAGS)

# Defaults for missing weather values, and multipliers for estimating each AQI from pm2_5.
DEFAULT_WEATHER = {
    "temperature_2m": 25.0,
    "relative_humidity_2m": 50.0,
    "wind_speed_10m": 5.0,
}
INDEX_PER_PM2_5 = {"us_aqi": 2.0, "european_aqi": 1.5}

SEQUENCE_LENGTH = 24


def get_feature_columns(
    df: DataFrame, exclude: tuple[str, ...] = ()
) -> tuple[str, ...]:
    """Return numeric column names in schema order, omitting the key, target and ``exclude``."""
    excluded_cols = {*HOUR_KEY, TARGET, *exclude}
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return tuple(name for name in numeric_cols if name not in excluded_cols)


def add_trend_features(series: Series) -> Series:
    """Add rolling means and mean differences for PM2.5 and PM10. Windows count rows, not hours."""
    return series.trailing(
        pm25_roll6=mean("pm2_5", 6),
        pm25_roll24=mean("pm2_5", 24),
        pm10_roll6=mean("pm10", 6),
        pm10_roll24=mean("pm10", 24),
        pm25_change_6h=rolling_mean_diff("pm2_5", 6),
        pm10_change_6h=rolling_mean_diff("pm10", 6),
    )


def build_features(series: Series) -> DataFrame:
    """Add calendar, trend and target columns to the series, and impute missing values.

    Trends are computed before imputation so that they reflect only observed values. A column that
    is entirely null within a series stays null and is left to the model's own fallback.
    """
    filled = add_trend_features(series).fill(
        interpolate=AIR_MEASURES, carry=WEATHER_MEASURES + TREND_FEATURES
    )
    target = coalesce(*TARGET_SOURCES, lit(0.0))
    return filled.rows.withColumns(
        {**extract_calendar_features("time"), TARGET: target}
    )


def fill_gaps(series: Series) -> DataFrame:
    """Interpolate air measures, forward/backward fill weather, and set remaining null measures to 0.

    ``filled_cells`` is the number of measures imputed in each row.
    """
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in MEASURES)
    with_null_counts = series.derive(filled_cells=null_count_sql)
    filled = with_null_counts.fill(interpolate=AIR_MEASURES, carry=WEATHER_MEASURES)
    return filled.rows.fillna(0.0, MEASURES)


def add_what_if_features(series: Series) -> DataFrame:
    """Add the what-if model's short rolling means and lags, computed from historical data."""
    features = {
        name: mean(measure, window_size)
        for name, (measure, window_size) in SHORT_ROLLING_MEANS.items()
    }
    features |= {name: previous_value(measure) for name, measure in SHORT_LAGS.items()}
    with_calendar = series.derive(hour="hour(time)", day_of_week="weekday(time)")
    return with_calendar.trailing(**features).rows


def expand_observations(
    observations: DataFrame, zero_is_missing: bool = True
) -> DataFrame:
    """Derive all what-if features for single observations, assuming steady-state conditions.

    ``zero_is_missing`` treats weather values of 0 as null, since forms often send 0 for blanks.
    """
    weather_cols = {
        name: coalesce(nullifzero(name) if zero_is_missing else name, lit(default))
        for name, default in DEFAULT_WEATHER.items()
    }
    features = {
        name: col(measure) for name, (measure, _) in SHORT_ROLLING_MEANS.items()
    }
    features |= {name: col(measure) for name, measure in SHORT_LAGS.items()}
    features |= {
        name: col("pm2_5") * factor for name, factor in INDEX_PER_PM2_5.items()
    }
    return observations.withColumns(weather_cols).withColumns(features)


def sequence_windows(
    series: Series,
    value_sql: str = TARGET,
    length: int = SEQUENCE_LENGTH,
    pad: bool = True,
) -> DataFrame:
    """Add ``history``, an array of ``value_sql`` over the previous ``length`` rows, oldest first.

    ``value_sql`` must never be null. Shorter histories are left-padded with the series' first
    value and flagged as ``padded``. If ``pad`` is false, those rows are dropped instead.
    """
    df = series.trailing(history=history(value_sql, length)).rows
    df = df.withColumn("padded", size("history") < length)
    if not pad:
        return df.filter("NOT padded")
    padding = f"array_repeat(coalesce(get(history, 0), {value_sql}), {length} - size(history))"
    return df.withColumn("history", expr(f"concat({padding}, history)"))
