"""Check time series operations against pandas, with and without splitting series into blocks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazecast.functions import trailing
from hazecast.operators import readings, skew
from hazecast.operators.asof import join_as_of
from hazecast.operators.series import Series
from hazecast.operators.skew import SAFE_GROUP_SETTING, HotGroups, salted_join
from hazecast.queries.shared_sql import LATEST_FETCH_READINGS
from hazecast.sources.tables import read_table
from tests.support import assert_tables_equal, run_sql


def series_with_gaps() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    keys = ["long"] * 300 + [None] * 90 + ["blank"] * 40 + ["short"] * 5 + ["single"]
    pdf = pd.DataFrame({"key": keys, "time": rng.permutation(len(keys))})
    for column, null_rate in (("dense", 0.2), ("sparse", 0.96)):
        null_mask = (rng.random(len(keys)) < null_rate) | (pdf["key"] == "blank")
        pdf[column] = np.where(null_mask, np.nan, rng.normal(50, 30, len(keys)))
    return pdf


def expected_steps(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("time").reset_index(drop=True)
    return pdf.assign(
        mean=pdf["dense"].rolling(20, min_periods=1).mean(),
        step=pdf["dense"].diff().rolling(6, min_periods=1).mean().ffill().bfill(),
        before=pdf["dense"].shift(),
        line=pdf["sparse"].interpolate(limit_direction="both"),
        held=pdf["sparse"].ffill(),
        sparse=pdf["sparse"].ffill().bfill(),
        n_so_far=pdf["time"].cumsum(),
        n_total=pdf["time"].sum(),
    )


@pytest.mark.parametrize("block_rows", [None, 3, 50])
def test_series_operations_match_pandas(spark, splitting_spark, block_rows):
    pdf = series_with_gaps()
    df = (splitting_spark if block_rows else spark).createDataFrame(pa.table(pdf))
    hot_groups = HotGroups.measure(df, ["key"])
    assert bool(hot_groups) == bool(block_rows)
    result = (
        Series.of(
            df.union(df),
            replace(hot_groups, largest=0, piece_rows=block_rows),
            drop_copies=True,
        )
        .derive(line="sparse", held="sparse")
        .trailing(
            mean=trailing.mean("dense", 20),
            step=trailing.rolling_mean_diff("dense", 6),
            before=trailing.previous_value("dense"),
        )
        .fill(interpolate=["line"], carry=["sparse", "step"], forward=["held"])
        .totals(n="time")
    )
    expected = pd.concat(
        expected_steps(group) for _, group in pdf.groupby("key", dropna=False)
    )
    assert_tables_equal(result.rows, pa.table(expected.reset_index(drop=True)))


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 60,000 rows, a third sharing one key, in a session with a 5,000-row skew threshold."""
    session = spark.newSession()
    session.conf.set(SAFE_GROUP_SETTING, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS time"
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_hot_series_is_split_across_partitions(lopsided):
    hot_groups = HotGroups.measure(lopsided, ["key"])
    assert [df.count() for df in hot_groups.separate(lopsided)] == [40_000, 20_000]
    numbered_df = Series.of(lopsided, hot_groups).totals(n="1").rows.where("key = -1")
    assert numbered_df.where("n_so_far = time / 3 + 1").count() == 20_000
    assert largest_partition_fraction(numbered_df.where("n_so_far > 0")) < 0.25


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(lopsided):
    lookup_df = (
        lopsided.select("key")
        .distinct()
        .where("key < 500")
        .selectExpr("key", "-key AS name")
    )
    salted_df = salted_join(
        lopsided, lookup_df, HotGroups.measure(lopsided, ["key"]), ["time"], "left"
    )
    unsalted_df = lopsided.join(lookup_df, "key", "left")
    assert_tables_equal(salted_df, unsalted_df)
    assert (
        largest_partition_fraction(salted_df.where("name IS DISTINCT FROM 0.5")) < 0.25
    )


def test_id_lists_over_limit_are_joined_without_broadcast_hint(
    splitting_spark, awkward_dir, monkeypatch
):
    for module in (readings, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_IDS", 0)
    monkeypatch.delattr(F, "broadcast")
    latest_series = readings.build_latest_fetch_series(
        read_table(splitting_spark, awkward_dir, "readings")
    )
    assert_tables_equal(
        latest_series.rows, run_sql(f"FROM {LATEST_FETCH_READINGS}", awkward_dir)
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_as_of_join_matches_brute_force_search(request, session):
    spark = request.getfixturevalue(session)
    rng = np.random.default_rng(5)
    events = pd.DataFrame(
        {"key": rng.integers(0, 4, 200), "at": rng.integers(0, 20, 200)}
    )
    versions = pd.DataFrame(
        {
            "key": rng.integers(0, 3, 30),
            "since": rng.integers(5, 15, 30),
            "id": rng.permutation(30),
        }
    )
    input_dfs = (spark.createDataFrame(pa.table(pdf)) for pdf in (events, versions))
    joined_rows = join_as_of(*input_dfs, ["key"], "at", ["since", "id"]).collect()
    assert len(joined_rows) == len(events)
    for row in joined_rows:
        candidates = versions[
            (versions["key"] == row.key) & (versions["since"] <= row.at)
        ]
        latest_version = max(
            zip(candidates["since"], candidates["id"]), default=(None, None)
        )
        assert (row.since, row.id) == latest_version
