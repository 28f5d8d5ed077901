"""Tests for statistical accuracy not covered by the SQL comparisons on sample data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazecast.operators import correlation, distributions, histograms, profiles
from hazecast.operators.metrics import QualityGate, compute_regression_metrics, trend
from hazecast.queries.monitoring import quality_gate
from hazecast.queries.profiles import approx_city_quantiles, approx_redelivery_rate
from hazecast.schemas import MEASURES
from hazecast.session import create_small_df
from tests.support import assert_tables_equal


def test_correlations_are_accurate_with_large_offsets_nulls_and_multiple_partitions(
    spark,
):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=30_000)
    tail_mask = np.arange(30_000) > 25_000
    pdf = pd.DataFrame(
        {
            "offset": 1e8 + signal,
            "late": np.where(tail_mask, signal + rng.normal(size=30_000), np.nan),
            "stuck_late": np.where(tail_mask, 0.1, signal),
            "stuck": 0.1,
            "blank": np.nan,
        }
    )
    df = spark.createDataFrame(pa.table(pdf)).coalesce(2)
    expected = pdf.assign(offset=pdf["offset"] - 1e8).corr()
    for a, b, count, actual in correlation.compute_correlation_matrix(
        df, list(pdf)
    ).collect():
        assert count == (pdf[a].notna() & pdf[b].notna()).sum()
        is_undefined = {a, b} & {"stuck", "blank"} or {a, b} == {"late", "stuck_late"}
        assert actual == (
            None if is_undefined else pytest.approx(expected[a][b], abs=1e-9)
        )


def test_describe_is_exact_for_high_cardinality_column_split_into_blocks(
    splitting_spark,
):
    column = pd.Series(np.random.default_rng(1).lognormal(size=5_002))
    df = splitting_spark.createDataFrame(pa.table({"x": column}))
    _, *actual = distributions.describe(df, ["x"]).first()
    assert actual == pytest.approx(
        [*column.describe(), column.skew(), column.kurt()], abs=1e-9
    )


def test_medians_are_exact_when_sketch_narrows_search_range(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=20_000),
            "two_camps": np.repeat([-5.0, 8.0], 10_000),
            "gappy": pd.Series(rng.normal(size=1_000)),
            "few": pd.Series([1.0, 2.0]),
        },
        index=range(20_000),
    )
    df = spark.createDataFrame(pa.table(pdf.assign(blank=np.nan)))
    actual = distributions.medians(df, [*pdf, "blank"], narrow_from=0)
    assert actual == pytest.approx(pdf.median().to_dict() | {"blank": 0}, abs=1e-12)


@pytest.mark.parametrize("keys", [["city"], []])
def test_find_outliers_joins_before_unpivoting(spark, keys, capsys):
    records = [("A", float(x), 1.0, None) for x in (1, 2, 3, 4, 4, 3, 2)]
    records += [("A", 50.0, None, None)] * 2 + [
        ("A", None, -5.0, None),
        ("A", None, None, None),
    ]
    df = create_small_df(
        spark, records, "city string, x double, y double, blank double"
    )
    outliers_df = distributions.find_outliers(df, ["x", "y", "blank"], keys)
    outliers_df.explain()
    plan_above_join = capsys.readouterr().out.partition("Join")[0]
    assert "posexplode" in plan_above_join
    high_outlier = ("A", "x", 50, pytest.approx(-1), pytest.approx(7))
    low_outlier = ("A", "y", -5, pytest.approx(1), pytest.approx(1))
    assert sorted(outliers_df.collect()) == [high_outlier, high_outlier, low_outlier]


def test_histogram_widens_bin_range_for_constant_column(spark):
    df = create_small_df(spark, [(7.0, None)] * 3, "x double, blank double")
    histogram_df = histograms.compute_histogram(
        df, histograms.Bins.spanning(df, ["x", "blank"], 2)
    )
    assert sorted(histogram_df.collect()) == [("x", 0, 6.5, 7, 0), ("x", 1, 7, 7.5, 3)]


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_approximate_quartiles_are_within_one_percent_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    readings_by_city = pd.read_parquet(f"{data_dir}/readings.parquet").groupby("city")
    rows = approx_city_quantiles(spark, data_dir).collect()
    non_null_counts = readings_by_city[list(MEASURES)].count().stack()
    assert sorted(row[:2] for row in rows) == sorted(
        non_null_counts.index[non_null_counts > 0]
    )
    for row in rows:
        sorted_values = np.sort(
            readings_by_city.get_group(row.city)[row.column_name].dropna()
        )
        n = len(sorted_values)
        assert (row.value_count, row.min_value, row.max_value) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in distributions.QUARTILES.items():
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n) + 1
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= row[name]
                <= sorted_values[min(max_rank, n) - 1]
            )


def test_redelivery_counts_are_exact_for_small_tables(spark, awkward_dir):
    readings_pdf = pd.read_parquet(f"{awkward_dir}/readings.parquet")
    city_hours = readings_pdf[["city", "time"]]
    landed_dates = readings_pdf["landed_at"].dt.date
    daily_stats = approx_redelivery_rate(spark, awkward_dir).collect()
    assert {row.landed_date for row in daily_stats} == set(landed_dates)
    for row in daily_stats:
        assert row.distinct_hours == len(
            city_hours[landed_dates == row.landed_date].drop_duplicates()
        )
        assert row.distinct_hours_so_far == len(
            city_hours[landed_dates <= row.landed_date].drop_duplicates()
        )
        assert (
            row.repeat_share
            == 1 - row.distinct_hours / (landed_dates == row.landed_date).sum()
        )


def test_redelivery_estimates_are_within_tolerance_and_order_independent(spark):
    readings_df = spark.range(400_000).selectExpr(
        "string(id div 2 % 150000) AS city",
        "TIMESTAMP_NTZ '2024-03-04 00:00' AS time",
        "timestampadd(DAY, id div 200000, time) AS landed_at",
    )
    estimates_df = profiles.estimate_redelivery_rate(readings_df)
    counts = [count for row in sorted(estimates_df.collect()) for count in row[2:4]]
    assert counts == pytest.approx([100_000, 100_000, 100_000, 150_000], rel=0.05)
    assert_tables_equal(
        profiles.estimate_redelivery_rate(readings_df.repartition(3)), estimates_df
    )


def test_r2_for_constant_label_is_one_only_for_exact_predictions(spark):
    rows = [("met", 0.1, 0.1)] * 3 + [
        ("missed", 0.1, 0.2),
        ("varied", 1, 2),
        ("varied", 3, 2),
    ]
    scored_df = create_small_df(
        spark, rows, "key string, target_aqi double, prediction double"
    )
    r2_by_key = dict(
        compute_regression_metrics(scored_df, ["key"]).select("key", "r2").collect()
    )
    assert r2_by_key == {"met": 1, "missed": 0, "varied": 0}


@pytest.mark.parametrize(
    ("metric", "first", "last", "expected"),
    [
        ("rmse", 10.0, 12.0, "degrading"),
        ("rmse", 10.0, 9.5, "stable"),
        ("mae", 10.0, 9.4, "improving"),
        ("r2", -1.0, -1.0, "improving"),
        ("r2", None, 0.9, "stable"),
    ],
)
def test_trend_thresholds(spark, metric, first, last, expected):
    endpoints_df = create_small_df(spark, [(first, last)], "a double, b double")
    assert endpoints_df.select(trend(metric, "a", "b")).first() == (expected,)


def test_quality_gate_evaluates_every_run(spark, awkward_dir):
    runs = pd.read_parquet(f"{awkward_dir}/training_runs.parquet").set_index("run_id")
    gate_results = quality_gate(spark, awkward_dir).collect()
    assert len(gate_results) == len(runs)
    for row in gate_results:
        expected = [runs["r2"][row.run_id] >= 0.5, runs["rmse"][row.run_id] <= 50]
        assert [row.r2_ok, row.rmse_ok, row.passed] == [*expected, all(expected)]
        assert [message.endswith("passed") for message in row.messages] == expected


def test_quality_gate_messages_include_value_threshold_and_status(spark):
    run_df = create_small_df(spark, [(0.75, None)], "r2 double, rmse double")
    assert QualityGate(0.75, 10).judge(run_df).first().messages == [
        "r2 is 0.75, must be at least 0.75: passed",
        "rmse is missing, must be at most 10: failed",
    ]
