"""Tests for physical plan properties that determine performance on large tables."""

import re
from types import SimpleNamespace

import pytest

from hazecast.errors import JobPreconditionFailed
from hazecast.operators.profiles import compute_hourly_profile
from hazecast.operators.skew import SAFE_GROUP_SETTING
from hazecast.plans.exploration import write_store_report
from hazecast.queries import audits, features, forecasts, ingest, profiles, requests
from hazecast.schemas import FEATURE_STORE_SCHEMA
from hazecast.session import get_checkpoint_dir
from hazecast.sources.registry import look_up_cities, only_supported, only_unsupported
from hazecast.sources.stored import FeatureStore
from hazecast.sources.tables import read_table
from tests.support import assert_tables_equal, create_df, hour


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.build_features, 1),
        (features.dedup_first_wins, 1),
        (features.holdout_split, 0),
        (forecasts.first_hazard_alerts, 1),
        (forecasts.health_advisories, 1),
        (forecasts.score_feature_store, 1),
        (ingest.join_air_weather, 1),
        (requests.read_request_uploads, 0),
        (requests.score_observations, 0),
        (audits.check_mixed_types, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_each_payload_is_parsed_once_and_only_if_needed(plan_of):
    assert plan_of(ingest.join_air_weather).count("from_json") == 2
    assert "weather_json" not in plan_of(ingest.decode_air_payloads)


def test_payloads_are_shuffled_once_with_fewer_partitions_than_cores(
    spark, sample_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    ingest.join_air_weather(session, sample_dir).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


def test_audit_scans_input_three_times(plan_of):
    assert (
        len(re.findall(r"^\(\d+\) Scan", plan_of(audits.integrity_suite), re.MULTILINE))
        == 3
    )


def test_report_scans_feature_store_five_times(spark, sample_dir, tmp_path):
    store_df = read_table(spark, sample_dir, "feature_store")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    write_store_report(store_df.mapInArrow(count_rows, store_df.schema), str(tmp_path))
    assert rows_scanned.value == 5 * store_df.count()
    hourly_means_df = spark.read.parquet(str(tmp_path / "hourly_means"))
    assert_tables_equal(hourly_means_df, compute_hourly_profile(store_df))


def test_scan_prunes_unused_columns(plan_of):
    read_schema = "ReadSchema: struct<time:timestamp_ntz,city:string,target_aqi:double>"
    assert read_schema in plan_of(profiles.weekday_profile)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert "partial_min" in plan_of(features.dedup_first_wins)


def test_city_lookup_uses_aqe_skew_join_when_registry_is_not_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    requests_df = session.range(0, 200_000, 1, 8).selectExpr(
        "id", "string(id * sign(id % 3)) AS city"
    )
    registry_df = session.range(1000).selectExpr(
        "string(double(id)) AS city", "0D AS latitude", "0D AS longitude"
    )
    joined_df = look_up_cities(requests_df, registry_df)
    assert len(joined_df.toArrow()) == 200_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("join", "hot_city"),
    [(look_up_cities, "'0'"), (only_supported, "'0'"), (only_unsupported, "NULL")],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_large_registry_join_salts_hot_key_without_aqe(spark, join, hot_city):
    def build_join(session):
        requests_df = session.range(0, 3000, 1, 8).selectExpr(
            "id", f"if(id % 3 = 0, {hot_city}, string(id)) AS city"
        )
        registry_df = session.range(1000).selectExpr(
            "string(id) AS city", "id / 20 AS latitude", "id / 10 AS longitude"
        )
        return join(requests_df, registry_df)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SAFE_GROUP_SETTING, "10")
    salted_df = build_join(session)
    unsalted_df = build_join(spark)
    assert salted_df.dtypes == unsalted_df.dtypes
    assert_tables_equal(salted_df, unsalted_df)
    row_partitions = salted_df.selectExpr(
        f"city <=> {hot_city}", "spark_partition_id()"
    ).collect()
    assert len({partition_id for is_hot, partition_id in row_partitions if is_hot}) > 1


def test_reading_store_by_date_prunes_partitions_and_row_groups(
    spark, tmp_path, capsys
):
    store = FeatureStore(spark, tmp_path)
    store.append(
        create_df(
            spark,
            [{"city": "A", "time": hour(n)} for n in (0, 1000)],
            FEATURE_STORE_SCHEMA,
        )
    )
    single_day_df = store.read([hour(0).date()])
    single_day_df.explain("formatted")
    assert ["period=2024-03-01" in path for path in single_day_df.inputFiles()] == [
        True
    ]
    assert re.search("PushedFilters: .*2024-03-04", capsys.readouterr().out)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(JobPreconditionFailed, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
