"""Test features, labels and formatting against hand-computed values."""

from math import nan

import pytest
from pyspark.sql.functions import weekday

from hazecast.functions import advice, levels, times
from hazecast.functions.numbers import round_half_even
from hazecast.operators import features
from hazecast.operators.readings import build_fetch_series
from hazecast.operators.selection import union_by_name
from hazecast.operators.series import Series
from hazecast.schemas import (
    FEATURE_STORE_SCHEMA,
    FEATURES,
    OBSERVATIONS_SCHEMA,
    READINGS_SCHEMA,
)
from hazecast.session import create_small_df
from tests.support import create_df, hour, values


def fetch(spark, **columns):
    rows = [dict(zip(columns, row_values)) for row_values in zip(*columns.values())]
    readings = (row | {"fetch_id": 1, "time": hour(n)} for n, row in enumerate(rows))
    return create_df(spark, readings, READINGS_SCHEMA)


def test_trend_features_are_computed_before_gap_filling(spark):
    raw_values = [None, 10, None, None, 40, 60, None, 30, None]
    features_pdf = features.build_features(
        build_fetch_series(fetch(spark, pm2_5=raw_values))
    ).toPandas()
    assert (
        list(features_pdf["pm2_5"])
        == list(features_pdf["target_aqi"])
        == [10, 10, 20, 30, 40, 60, 45, 30, 30]
    )
    assert list(features_pdf["pm25_roll6"]) == [
        10,
        10,
        10,
        10,
        25,
        110 / 3,
        110 / 3,
        130 / 3,
        130 / 3,
    ]
    assert list(features_pdf["pm25_roll24"][-2:]) == [35, 35]
    assert list(features_pdf["pm25_change_6h"]) == [20] * 9
    assert features_pdf["pm10_roll6"].isna().all()
    assert list(features_pdf["dayofweek"]) == [0] * 9


def test_sequence_windows_support_optional_padding_and_multiple_features(spark):
    series = Series.of(fetch(spark, pm10=[1, 2, 3], pm2_5=[4, 5, 6]), ["fetch_id"])
    padded_df = features.sequence_windows(series, "pm10", 2)
    assert values(padded_df, "history") == [[1, 1], [1, 1], [1, 2]]
    multivariate_df = features.sequence_windows(
        series, "array(pm10, pm2_5)", 2, pad=False
    )
    assert values(multivariate_df, "history") == [[[1, 4], [2, 5]]]


def test_feature_columns_exclude_keys_and_label(spark):
    store_df = create_df(spark, [], FEATURE_STORE_SCHEMA)
    assert features.get_feature_columns(store_df) == FEATURES
    assert "us_aqi" not in features.get_feature_columns(store_df, exclude=("us_aqi",))


@pytest.mark.parametrize(("zero_is_missing", "temperature"), [(True, 25), (False, 0)])
def test_observation_expands_to_steady_state_features(
    spark, zero_is_missing, temperature
):
    observations_df = create_df(
        spark, [{"pm2_5": 10, "pm10": 30, "temperature_2m": 0}], OBSERVATIONS_SCHEMA
    )
    row = features.expand_observations(observations_df, zero_is_missing).first()
    assert (row.temperature_2m, row.temp_roll_6h) == (temperature, temperature)
    assert (row.humidity_roll_6h, row.pm10_lag_1h, row.us_aqi, row.european_aqi) == (
        50,
        30,
        20,
        15,
    )


def test_hazard_level_category_and_advice_band_at_boundaries(spark):
    expected = [
        (-1.0, "Good", "Good", 1),
        (49.99, "Good", "Good", 1),
        (50.0, "Good", "Moderate", 2),
        (100.0, "Moderate", "Unhealthy for Sensitive Groups", 3),
        (150.0, "Unhealthy", "Unhealthy", 4),
        (200.0, "Very Unhealthy", "Very Unhealthy", 5),
        (300.0, "Very Unhealthy", "Hazardous", 5),
        (None, None, None, None),
        (nan, None, None, None),
    ]
    df = create_small_df(spark, [row[:1] for row in expected], "x double")
    labels_df = df.select(
        levels.hazard_level("x"), levels.category("x"), advice.get_advice_band("x")
    )
    assert labels_df.collect() == [row[1:] for row in expected]
    assert df.select(levels.hazard_level("x", (-5, 0, 5))).first() == ("Moderate",)


def test_rounds_half_to_even_and_preserves_large_values(spark):
    df = create_small_df(spark, zip([0.125, 0.375, -1.234, 1e308, None]), "x double")
    actual = [x for (x,) in df.select(round_half_even("x", 2)).collect()]
    assert actual == [0.12, 0.38, -1.23, 1e308, None]


def test_time_formats(spark):
    timestamp = times.timestamp_ntz_literal(hour(47))
    formatters = (
        times.iso_text,
        times.minute_text,
        times.short_label,
        times.date_stamp,
    )
    row = spark.range(1).select(
        *(formatter(timestamp) for formatter in formatters),
        times.day_name(weekday(timestamp))
    )
    expected = (
        "2024-03-05T23:00:00",
        "2024-03-05 23:00",
        "Mar 05, 23:00",
        "20240305",
        "Tuesday",
    )
    assert row.first() == expected


def test_unions_batches_by_column_name(spark):
    batches = [
        create_small_df(spark, [(1, 2)], "a int, b int"),
        create_small_df(spark, [(3,)], "b int"),
    ]
    assert union_by_name(batches).collect() == [(1, 2), (None, 3)]
