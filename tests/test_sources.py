"""Tests for feed sources, payload decoding, CSV handling and stored tables."""

import csv
import io
import shutil
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from hazecast.errors import JobPreconditionFailed
from hazecast.functions import csv_text
from hazecast.schemas import (
    FEATURE_FILES_SCHEMA,
    FEATURE_STORE_SCHEMA,
    FEED_FETCHES_SCHEMA,
    REQUEST_UPLOADS_SCHEMA,
    TRAINING_RUNS_SCHEMA,
)
from hazecast.session import create_small_df
from hazecast.sources import csv_files, exports, feeds, payloads, registry
from hazecast.sources.files import Folder
from hazecast.sources.stored import FeatureStore, RunHistory
from tests.awkward import EXPECTED_PAYLOAD_STATUS, payload
from tests.support import create_df, hour, values


def test_decode_assigns_expected_status_to_each_payload(spark):
    rows = [
        {"fetch_id": n, "air_json": p, "weather_json": p}
        for n, p in enumerate(EXPECTED_PAYLOAD_STATUS)
    ]
    decoded = sorted(
        payloads.decode(create_df(spark, rows, FEED_FETCHES_SCHEMA)).collect()
    )
    assert (
        dict(zip(EXPECTED_PAYLOAD_STATUS, (row.air_status for row in decoded)))
        == EXPECTED_PAYLOAD_STATUS
    )
    assert (
        dict(zip(EXPECTED_PAYLOAD_STATUS, (row.weather_status for row in decoded)))
        == EXPECTED_PAYLOAD_STATUS
    )


def test_decode_rejects_json_envelope_injection_and_infinite_values(spark):
    # The corrupted payloads are synthetic test data.
    valid_payload = payload([0], pm10=[1])
    expected_statuses = {
        valid_payload: "ok",
        valid_payload.replace("latitude", "guard"): "ok",
        valid_payload + '],"x":[1': "not_json",
        valid_payload + '],"complete":true} junk': "not_json",
        f'{valid_payload}],"body":[{{}},{valid_payload}': "not_json",
        valid_payload + ',{"guard":"forged"}]} junk': "not_json",
        valid_payload.replace("[1]", "[1e999]"): "malformed",
        valid_payload.replace("[1]", "[-1e999]"): "malformed",
    }
    rows = [
        {"fetch_id": fetch_id, "air_json": text}
        for fetch_id, text in enumerate(expected_statuses)
    ]
    decoded_df = payloads.decode(create_df(spark, rows, FEED_FETCHES_SCHEMA))
    assert values(decoded_df, "air_status", "fetch_id") == list(
        expected_statuses.values()
    )


def test_weather_is_joined_on_timestamp_keeping_first_occurrence(spark):
    fetch = {
        "fetch_id": 1,
        "air_json": payload([0, 1, 0, 2], pm10=[None, 2, 3, 4]),
        "weather_json": payload([9, 1, 0, 1], temperature_2m=[90, 10, 5, 11]),
    }
    hourly_df = payloads.explode_hourly_rows(
        payloads.decode(create_df(spark, [fetch, fetch], FEED_FETCHES_SCHEMA))
    )
    actual = sorted(hourly_df.select("time", "pm10", "temperature_2m").collect())
    assert actual == [(hour(0), None, 5), (hour(1), 2, 10), (hour(2), 4, None)]


def test_feeds_with_identical_timestamps_are_exploded_together(spark, monkeypatch):
    fetch = {
        "fetch_id": 1,
        "air_json": payload([0, 1, 0, 2], pm10=[None, 2, 3, 4]),
        "weather_json": payload([0, 1, 0, 2], temperature_2m=[None, 10, 5, 11]),
    }
    decoded_df = payloads.decode(create_df(spark, [fetch], FEED_FETCHES_SCHEMA))
    group_by_inputs = []
    original_group_by = type(decoded_df).groupBy
    monkeypatch.setattr(
        type(decoded_df),
        "groupBy",
        lambda df, *keys: group_by_inputs.append(df) or original_group_by(df, *keys),
    )
    actual = sorted(
        payloads.explode_hourly_rows(decoded_df)
        .select("time", "pm10", "temperature_2m")
        .collect()
    )
    assert actual == [(hour(0), None, None), (hour(1), 2, 10), (hour(2), 4, 11)]
    assert [df.count() for df in group_by_inputs] == [4]


def test_failed_request_becomes_error_row_after_retries(spark):
    def fake_fetch(request, failed_feeds=set()):
        if request["city"] == "Delhi":
            raise TimeoutError("too slow")
        if request["city"] == "London" and request["feed"] not in failed_feeds:
            failed_feeds.add(request["feed"])
            raise ConnectionError
        return None if request["feed"] == "weather" else f"{request['past_days']} days"

    requests_df = feeds.plan_requests(registry.built_in_registry(spark), past_days=10)
    responses_df = feeds.collect_payloads(
        requests_df, feeds.CallableFeedSource(fake_fetch, pause_seconds=0)
    )
    actual = {
        (row.city, row.feed): (row.payload, row.error) for row in responses_df.collect()
    }
    assert len(actual) == 50
    assert actual["Delhi", "air"] == (None, "TimeoutError: too slow")
    assert actual["London", "air"] == ("2 days", None)
    assert actual["London", "weather"] == (None, "no_answer")
    fetches = feeds.payloads_to_fetches(responses_df, hour(3)).collect()
    assert len({fetch.fetch_id for fetch in fetches}) == 25
    assert {(f.landed_at, f.air_json) for f in fetches} == {
        (hour(3), "2 days"),
        (hour(3), None),
    }


def test_table_feed_source_distinguishes_missing_city_from_null_payload(spark):
    responses = [
        ("Delhi", "air", "{"),
        ("Delhi", "weather", None),
        ("Elsewhere", "air", "{}"),
    ]
    source = feeds.TableFeedSource(
        create_small_df(spark, responses, "city string, feed string, payload string")
    )
    cities_df = registry.built_in_registry(spark).filter("city IN ('Delhi', 'London')")
    assert sorted(
        feeds.collect_payloads(feeds.plan_requests(cities_df), source).collect()
    ) == [
        ("Delhi", "air", "{", None),
        ("Delhi", "weather", None, "no_answer"),
        ("London", "air", None, "not_found"),
        ("London", "weather", None, "not_found"),
    ]


def test_http_call_builds_query_string_from_planned_request(spark, monkeypatch):
    monkeypatch.setattr(feeds, "urlopen", lambda url, timeout: io.BytesIO(url.encode()))
    request = feeds.plan_requests(registry.built_in_registry(spark)).first().asDict()
    assert feeds.HttpCall({"air": "https://feed.example/air"})(request) == (
        "https://feed.example/air?latitude=24.8607&longitude=67.0011&past_days=2&forecast_days=4"
        "&hourly=pm10&hourly=pm2_5&hourly=european_aqi&hourly=us_aqi"
    )


def test_supported_cities_require_exact_name_match(spark):
    requests_df = create_small_df(
        spark, zip(["Delhi", "delhi", "Delhi ", None]), "city string"
    )
    registry_df = registry.built_in_registry(spark)
    assert registry.only_supported(requests_df, registry_df).collect() == [("Delhi",)]
    assert registry.only_unsupported(requests_df, registry_df).count() == 3


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('ab,"\n é', max_size=20), min_size=40, max_size=60))
def test_csv_splitting_matches_standard_library(spark, contents):
    contents += [content.replace("\n", "\r\n") for content in contents]
    split_sql = f"transform({csv_text.split_records_sql('content')}, line -> {csv_text.split_fields_sql('line')})"
    parsed_df = create_small_df(spark, zip(contents), "content string").selectExpr(
        "content", split_sql
    )
    for content, records in parsed_df.collect():
        assert records == [
            fields for fields in csv.reader(io.StringIO(content, newline="")) if fields
        ]


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    content = "city\r\nA\rB\n\r\n\rC\r\r\nD\r"
    upload_df = create_df(
        spark, [{"file_name": "a.csv", "content": content}], REQUEST_UPLOADS_SCHEMA
    )
    assert values(csv_files.parse_uploaded_cities(upload_df), "city", "position") == [
        "A\rB",
        "\rC\r",
        "D\r",
    ]
    content = f"time,city\n{hour(0)},A\rB\r\n{hour(1)},C"
    records_df = csv_files.parse_feature_records(
        create_df(spark, [{"content": content}], FEATURE_FILES_SCHEMA)
    )
    actual = sorted(records_df.select("record_no", "city", "problem").collect())
    assert actual == [(1, "A\rB", None), (2, "C", None)]


def test_large_upload_is_parsed_without_truncation(spark):
    city_lines = "\n".join(f"Town {i}" for i in range(50_000))
    content = f'city\n{city_lines}\n"{'x"",' * 100_000}"{"," * 100_000}'
    upload_df = create_df(
        spark, [{"file_name": "a.csv", "content": content}], REQUEST_UPLOADS_SCHEMA
    )
    [last_row] = (
        csv_files.parse_uploaded_cities(upload_df).filter("position > 50000").collect()
    )
    assert last_row.city == 'x",' * 100_000


def test_reads_uploads_from_directory(spark, tmp_path):
    (tmp_path / "list.csv").write_text("city\nÅsa\nÅsa\n", encoding="utf-8")
    (tmp_path / "list.txt").write_text("city\nAlder\n")
    cities_df = csv_files.parse_uploaded_cities(
        csv_files.scan_uploads(spark, str(tmp_path))
    )
    assert set(cities_df.select("city", "error").collect()) == {
        ("Åsa", None),
        (None, "not_csv"),
    }


def hours(spark, offsets, pm10):
    rows = ({"city": "A", "time": hour(offset), "pm10": pm10} for offset in offsets)
    return create_df(spark, rows, FEATURE_STORE_SCHEMA)


def test_insert_absent_never_updates_existing_rows(spark, tmp_path):
    store = FeatureStore(spark, tmp_path / "store")
    assert (
        store.read().dtypes == hours(spark, [], None).dtypes and store.read().isEmpty()
    )
    store.insert_absent(hours(spark, [0, 30], None))
    assert values(store.insert_absent(hours(spark, [30, 60], 5.0)), "time") == [
        hour(60)
    ]
    assert store.insert_absent(hours(spark, [30, 60], 6.0)).isEmpty()
    assert values(store.read(), "pm10") == [None, None, 5.0]
    assert values(store.read([date(2024, 3, 5)]), "time") == [hour(30)]


def test_retrying_interrupted_write_creates_no_duplicates(spark, tmp_path, monkeypatch):
    def interrupt_publish(*_):
        raise InterruptedError

    store = FeatureStore(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", interrupt_publish)
        store.insert_absent(hours(spark, [0, 1], 1.0))
    assert store.read().isEmpty()
    store.insert_absent(hours(spark, [0, 1], 1.0))
    assert store.read().count() == 2


def test_retry_completes_write_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    def publish_march_only(directory, pending, name, original_publish=Folder.publish):
        if "2024-03" not in name:
            raise InterruptedError
        return original_publish(directory, pending, name)

    store = FeatureStore(spark, tmp_path)
    df = hours(spark, [0, 1000], 1.0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_march_only)
        store.append(df, "same")
    assert values(store.append(df, "same"), "time") == [hour(1000)]
    assert values(store.read(), "time") == [hour(0), hour(1000)]


def test_insert_lists_only_affected_partitions_and_skips_empty_writes(spark, tmp_path):
    store = FeatureStore(spark, tmp_path)
    store.append(hours(spark, [0, 1000], 1.0), "first")
    march_partition = tmp_path / "period=2024-03-01"
    for write_id in range(300):
        shutil.copytree(
            march_partition / "write=first", march_partition / f"write={write_id}"
        )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert values(store.insert_absent(hours(spark, [1000, 1001], 2.0)), "time") == [
        hour(1001)
    ]
    assert files_discovered.getCount() - count_before == 2
    paths_before = set(tmp_path.rglob("*"))
    assert store.insert_absent(hours(spark, [1001], 3.0)).isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before


def test_writes_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(JobPreconditionFailed):
        FeatureStore(spark, tmp_path).insert_absent(hours(spark, [0], 1.0))
    with pytest.raises(AnalysisException):
        exports.write_csv(hours(spark, [0], 1.0), str(tmp_path), ["time"])
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_run_history_rounds_metrics_fills_defaults_and_is_append_only(spark, tmp_path):
    history = RunHistory(spark, tmp_path / "runs")
    assert history.read().isEmpty()
    history.log(
        create_df(
            spark,
            [{"run_id": 1, "timestamp": hour(5), "r2": -0.123456}],
            TRAINING_RUNS_SCHEMA,
        )
    )
    earlier_run = {"run_id": 2, "timestamp": hour(1), "r2": float("nan")}
    history.log(create_df(spark, [earlier_run], TRAINING_RUNS_SCHEMA))
    logged_runs = history.oldest_first().select("run_id", "rmse", "r2").collect()
    assert logged_runs == [(2, 0, 0), (1, 0, -0.1235)]


def test_write_csv_writes_headers_and_sorted_rows(spark, tmp_path):
    exports.write_csv(
        hours(spark, [3, 1, 2], None), str(tmp_path / "out"), ["city", "time"]
    )
    files = sorted(Path(tmp_path, "out").glob("*.csv"))
    records = [
        record
        for path in files
        for record in csv.DictReader(io.StringIO(path.read_text()))
    ]
    assert [record["time"][11:16] for record in records] == ["01:00", "02:00", "03:00"]
    assert list(records[0]) == FEATURE_STORE_SCHEMA.names and records[0]["pm10"] == ""
