"""End-to-end job tests for behavior not covered by query result comparisons."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from hazecast.__main__ import main
from hazecast.errors import FeatureMismatch, JobPreconditionFailed, ModelUnavailable
from hazecast.functions.advice import ADVICE
from hazecast.models.linear import fit_ridge
from hazecast.operators.validation import split_observations
from hazecast.plans import evaluation, ingest, serving
from hazecast.plans.audit import CHECKS, audit
from hazecast.plans.forecasts import get_latest_forecasts, publish_documents
from hazecast.queries import forecasts, forecasts_sql, requests_sql
from hazecast.queries.inputs import load_linear
from hazecast.sources import feeds
from hazecast.sources.registry import built_in_registry
from hazecast.sources.tables import read_table, read_tables
from tests.awkward import payload
from tests.support import assert_tables_equal, hour, run_sql

RIDGE_ONLY = {"ridge": fit_ridge}


def test_cli_runs_pipeline_end_to_end(spark, sample_dir, tmp_path, capsys):
    def run_cli(command: str) -> dict:
        main([*command.split(), "--home", str(tmp_path / "home")])
        return json.loads(capsys.readouterr().out)

    with pytest.raises(SystemExit, match="1"):
        run_cli("train")
    source_args = f"--fetches {sample_dir}/feed_fetches.parquet --registry {sample_dir}/cities.parquet"
    result = run_cli(f"full {source_args} --candidates ridge lasso")
    assert result["passed"] and result["successful"] > 0
    assert run_cli("status")["most_common_model"] == result["model_name"]
    (tmp_path / "old.csv").write_text(
        "city,time,target_aqi\nA,2020-01-01 00:00:00,5\nA,never,5\n"
    )
    assert run_cli(f"import --input {tmp_path}/old.csv") == {"rows_added": 1}
    assert list(pd.read_parquet(tmp_path / "home/rejected_records")["record"]) == [
        "A,never,5"
    ]
    assert (
        run_cli(f"report --output {tmp_path}/report")["row_count"]
        == result["total_rows"] + 1
    )
    row_counts = dict(
        column_statistics=18, hourly_means=24, target_histogram=30, top_correlations=81
    )
    assert {
        name: len(pd.read_parquet(tmp_path / "report" / name)) for name in row_counts
    } == row_counts
    run_cli(f"explain --output {tmp_path}/why")
    assert set(pd.read_parquet(tmp_path / "why")["rank"]) == set(range(1, 11))
    assert run_cli(f"explain-hours --output {tmp_path}/hours")["cities"] > 0
    tables = {
        "requests": "forecast_requests",
        "readings": "readings",
        "registry": "cities",
    }
    input_args = " ".join(
        f"--{option} {sample_dir}/{name}.parquet" for option, name in tables.items()
    )
    serve_result = run_cli(f"serve {input_args} --output {tmp_path}/served")
    assert (
        serve_result.items()
        >= json.loads((tmp_path / "served/model.json").read_text()).items()
    )
    model_metadata = [
        serve_result[name] for name in ("name", "kind", "feature_count", "sample_count")
    ]
    assert model_metadata == [result["model_name"], "linear", 17, result["total_rows"]]
    assert (
        serve_result["trained_at"]
        and serve_result["hours_served"] > serve_result["failures"] > 0
    )
    responses = pd.read_parquet(tmp_path / "served/responses")
    assert set(responses["model_name"]) == {serve_result["name"]}
    assert responses["generated_at"].nunique() == 1
    forecast_result = run_cli(
        f"forecast --readings {sample_dir}/readings.parquet --output {tmp_path}/out"
    )
    lines = [
        line
        for path in tmp_path.glob("out/*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == forecast_result["documents"]
    assert json.loads(lines[0])["predictions"][0]["timestamp"][10] == "T"


def test_cli_runs_ingestion_and_audit_commands(
    spark, sample_dir, tmp_path, capsys, monkeypatch
):
    def run_cli(command: str) -> dict:
        main(command.split())
        return json.loads(capsys.readouterr().out)

    response = payload([0, 1], us_aqi=[40, 60])
    monkeypatch.setattr(feeds, "HttpCall", lambda urls: lambda request: response)
    fetches_arg = f"--fetches {tmp_path}/landing"
    assert run_cli(f"fetch {fetches_arg} --air-url a --weather-url w") == {
        "calls": 50,
        "failed_calls": 0,
    }
    assert run_cli(f"stream {fetches_arg} --home {tmp_path}/home") == {"total_rows": 50}
    backfill = run_cli(f"backfill {fetches_arg} --home {tmp_path}/home --city Delhi")
    assert (
        backfill["total_cities"],
        backfill["successful"],
        backfill["rows_added"],
    ) == (1, 1, 0)
    single_city_command = f"fetch {fetches_arg} --air-url a --weather-url w --cities Delhi --forecast-days 1"
    assert run_cli(single_city_command)["calls"] == 2
    audit_result = run_cli(
        f"audit --input {sample_dir}/staged_features.parquet --output {tmp_path}/audit"
    )
    failed_mask = ~pd.read_parquet(tmp_path / "audit")["passed"]
    assert audit_result == {"problems": [], "failed_batches": failed_mask.sum()}


def test_each_valid_batch_request_gets_one_response(spark, awkward_dir, tmp_path):
    readings_df, cities_df = read_tables(spark, awkward_dir, "readings", "cities")
    requests_df = read_table(spark, awkward_dir, "forecast_requests")
    service = serving.ForecastService(
        readings_df, cities_df, load_linear(spark, awkward_dir)
    )
    service.answer_batches(requests_df, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    responses_df = output_df.selectExpr("request_id", "size(entries) AS n")
    entries_sql = f"FROM ({requests_sql.FORECAST_BATCH_REQUESTS}) WHERE position > 0"
    expected = run_sql(
        f"SELECT request_id, count(*) AS n {entries_sql} GROUP BY ALL", awkward_dir
    )
    assert_tables_equal(responses_df, expected)


def test_forecast_documents_start_from_as_of_time(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "readings")
    model = load_linear(spark, awkward_dir)
    latest_df = get_latest_forecasts(readings_df, model)
    path = str(tmp_path / "out")
    documents_df = publish_documents(
        latest_df, path, "hourly", hour(0), hours=1, as_of=hour(50)
    )
    upcoming_sql = (
        f"FROM ({forecasts_sql.EXPORT_PREDICTIONS_CSV}) WHERE time >= '{hour(50)}'"
    )
    expected = run_sql(
        f"SELECT city, [min(time)] AS timestamp {upcoming_sql} GROUP BY city",
        awkward_dir,
    )
    assert_tables_equal(documents_df.select("city", "predictions.timestamp"), expected)


def test_services_reject_missing_and_mismatched_models(spark, awkward_dir, tmp_path):
    for data_dir, model_name in ((awkward_dir, "unknown"), (str(tmp_path), "hourly")):
        with pytest.raises(ModelUnavailable):
            load_linear(spark, data_dir, model_name)
    observations_df = read_table(spark, awkward_dir, "observations")
    with pytest.raises(FeatureMismatch):
        serving.score_observations(observations_df, load_linear(spark, awkward_dir))
    valid_count, rejected_count = (
        df.count() for df in split_observations(observations_df)
    )
    assert (
        valid_count
        and rejected_count
        and valid_count + rejected_count == observations_df.count()
    )


def test_health_advice_depends_only_on_aqi_band(spark, awkward_dir):
    latest_pdf = run_sql(forecasts_sql.EXPORT_PREDICTIONS_CSV, awkward_dir).to_pandas()
    expected = []
    for city, aqi in (
        latest_pdf.sort_values("time").groupby("city")["prediction"].last().items()
    ):
        band = 1 + sum(aqi >= threshold for threshold in (50, 100, 150, 200))
        items = enumerate(ADVICE[band - 1].items(), start=1)
        expected += [
            (city, position, pytest.approx(aqi), band, *item)
            for position, item in items
        ]
    assert (
        sorted(map(tuple, forecasts.health_advisories(spark, awkward_dir).collect()))
        == expected
    )
    assert [len(set(items.values())) for items in ADVICE] == [3] * 5


def test_acceptance_checks_reject_nondeterministic_model(spark, awkward_dir):
    class NondeterministicModel:
        def transform(self, df):
            unseeded_random = expr("double(reflect('java.lang.Math', 'random'))")
            return df.withColumn("prediction", unseeded_random)

    with pytest.raises(JobPreconditionFailed):
        evaluation.run_acceptance_checks(
            read_table(spark, awkward_dir, "feature_store"),
            {"odd": NondeterministicModel()},
        )


def test_audit_reports_missing_columns_and_continues(spark, awkward_dir):
    staged_df = read_table(spark, awkward_dir, "staged_features")
    result = audit(staged_df.where("batch_id = 5").drop("city", "target_aqi"))
    assert result.problems == [
        "The column city is missing.",
        "The column target_aqi is missing.",
    ]
    batch_result = result.batches.first()
    failed_checks = [check for check in CHECKS if not batch_result[check]]
    assert failed_checks == ["structure_ok", "keys_ok", "spellings_ok", "leakage_ok"]
    assert not batch_result.passed
    assert audit(staged_df.where("false")).problems == ["The table is empty."]


def test_audit_supports_typed_table_without_grouping_keys(spark):
    target_leakage_df = spark.range(48).selectExpr(
        "timestamp_seconds(id * 3600) AS time",
        "if(id < 24, 'Alder', 'Birch') AS city",
        "id % 24 AS hour",
        "id % 5 / 2 AS pm10",
        "id % 7 / 2 AS pm2_5",
        "id % 7 * 9D AS target_aqi",
    )
    result = audit(target_leakage_df, keys=[])
    [batch_result] = result.batches.collect()
    assert [check for check in CHECKS if not batch_result[check]] == ["leakage_ok"]
    assert not result.problems
