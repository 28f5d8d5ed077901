"""Command-line interface for scheduled jobs: ``python -m hazecast <job> --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.errors import JobPreconditionFailed
from hazecast.explain import shapley
from hazecast.functions.times import utc_now
from hazecast.operators.metrics import QualityGate
from hazecast.plans import (
    audit,
    explanation,
    exploration,
    forecasts,
    ingest,
    lifecycle,
    monitoring,
    serving,
    training,
)
from hazecast.plans.deployment import Deployment
from hazecast.session import build_session
from hazecast.sources import csv_files, feeds
from hazecast.sources.registry import built_in_registry
from hazecast.sources.tables import read_parquet
from hazecast.streaming.fetches import start_ingest
from hazecast.streaming.runner import BYTES_PER_BATCH, Landing

OPTIONS = {
    "home": {
        "required": True,
        "help": "folder of the feature store, models and run history",
    },
    "fetches": {"required": True, "help": "Parquet folder of raw feed answers"},
    "readings": {"required": True, "help": "Parquet table of decoded hours"},
    "requests": {"required": True, "help": "Parquet table of forecast requests"},
    "hours": {
        "help": "Parquet table of city and time (default: each city's worst recent hour)"
    },
    "input": {"required": True, "help": "path to read"},
    "output": {"required": True, "help": "new path to write"},
    "air-url": {"required": True, "help": "address of the air feed"},
    "weather-url": {"required": True, "help": "address of the weather feed"},
    "registry": {
        "help": "Parquet table of supported cities (default: the built-in ones)"
    },
    "cities": {"nargs": "+", "help": "only these cities"},
    "city": {"help": "only this city"},
    "days": {
        "type": int,
        "default": ingest.BACKFILL_DAYS,
        "help": "number of past days",
    },
    "forecast-days": {
        "type": int,
        "default": feeds.FORECAST_DAYS,
        "help": "days from today on",
    },
    "min-r2": {
        "type": float,
        "default": QualityGate.min_r2,
        "help": "lowest r2 to pass",
    },
    "max-rmse": {
        "type": float,
        "default": QualityGate.max_rmse,
        "help": "highest rmse to pass",
    },
    "candidates": {
        "nargs": "+",
        "choices": list(training.CANDIDATES_WITH_NETWORK),
        "default": list(training.CANDIDATES),
        "help": "models to compare (default: all but the network)",
    },
    "force": {
        "action": "store_true",
        "help": "retrain even if the saved model is usable",
    },
    "interval": {
        "help": "keep running at this pace, such as '1 hour' (default: catch up and end)"
    },
    "batch-bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "landed bytes per batch",
    },
    "accept-behind": {
        "action": "store_true",
        "help": "go on if fetches land out of order",
    },
}

Job = Callable[[SparkSession, argparse.Namespace], dict]


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.registry:
        return read_parquet(spark, args.registry, schemas.CITIES_SCHEMA)
    return built_in_registry(spark)


def _load_ingest_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, Deployment]:
    fetches = read_parquet(spark, args.fetches, schemas.FEED_FETCHES_SCHEMA)
    return fetches, _load_registry(spark, args), Deployment(spark, args.home)


def _get_candidate_fitters(args: argparse.Namespace) -> dict[str, training.Fitter]:
    return {name: training.CANDIDATES_WITH_NETWORK[name] for name in args.candidates}


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Fetch both feeds for all or selected registered cities and store the raw responses."""
    source = feeds.CallableFeedSource(
        feeds.HttpCall({"air": args.air_url, "weather": args.weather_url})
    )
    registry = _load_registry(spark, args)
    if args.cities:
        registry = registry.filter(registry["city"].isin(args.cities))
    requests = feeds.plan_requests(registry, args.days, args.forecast_days)
    responses = feeds.collect_payloads(requests, source)
    feeds.payloads_to_fetches(responses, utc_now()).write.mode("append").parquet(
        args.fetches
    )
    return {
        "calls": responses.count(),
        "failed_calls": responses.dropna(subset="error").count(),
    }


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Ingest raw fetches into the feature store."""
    return ingest.ingest(*_load_ingest_inputs(spark, args), args.cities).summary


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Backfill features for past days, up to and including each fetch date."""
    return ingest.backfill(
        *_load_ingest_inputs(spark, args), args.days, args.city
    ).summary


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Ingest fetches as they arrive, resuming where the last run stopped."""
    deployment = Deployment(spark, args.home)
    landing = Landing(
        args.fetches, None, args.batch_bytes, args.interval, args.accept_behind
    )
    start_ingest(landing, _load_registry(spark, args), deployment).awaitTermination()
    return {"total_rows": deployment.store.read().count()}


def _run_import(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Append new hourly rows from CSV files to the feature store."""
    deployment = Deployment(spark, args.home)
    files = csv_files.scan_feature_files(spark, args.input)
    added_df = ingest.append_files(
        files, deployment.store, f"{deployment.home}/rejected_records"
    )
    return {"rows_added": added_df.count()}


def _run_train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train all candidate models on the feature store and deploy the best one."""
    deployment = Deployment(spark, args.home)
    gate = QualityGate(args.min_r2, args.max_rmse)
    return training.train(
        deployment.store.read(), deployment, gate, _get_candidate_fitters(args)
    ).summary


def _run_full_pipeline(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run ingestion followed by training."""
    inputs = _load_ingest_inputs(spark, args)
    gate = QualityGate(args.min_r2, args.max_rmse)
    ingest_result, train_result = lifecycle.ingest_and_train(
        *inputs, args.cities, gate, _get_candidate_fitters(args)
    )
    return ingest_result.summary | train_result.summary


def _run_ensure_model(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Ensure a usable model is deployed, running only the steps required."""
    inputs = _load_ingest_inputs(spark, args)
    return asdict(
        lifecycle.ensure_model(*inputs, args.force, _get_candidate_fitters(args))
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish a JSON forecast for every city using the deployed model."""
    model = Deployment(spark, args.home).models.load()
    latest_df = forecasts.get_latest_forecasts(
        read_parquet(spark, args.readings, schemas.READINGS_SCHEMA), model
    )
    documents = forecasts.publish_documents(
        latest_df, args.output, model.name, utc_now()
    )
    return {"model_name": model.name, "documents": documents.count()}


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Serve a table of forecast requests using the deployed model."""
    requests = read_parquet(spark, args.requests, schemas.FORECAST_REQUESTS_SCHEMA)
    readings = read_parquet(spark, args.readings, schemas.READINGS_SCHEMA)
    models = Deployment(spark, args.home).models
    metadata, responses = serving.serve(
        requests, readings, _load_registry(spark, args), models, args.output
    )
    counts = responses.selectExpr(
        "count(time) AS hours_served", "count(error) AS failures"
    )
    return metadata | counts.first().asDict()


def _run_explain_hours(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write Shapley values and local surrogate weights for one hour per city."""
    deployment = Deployment(spark, args.home)
    features = deployment.store.read()
    hours = (
        spark.read.parquet(args.hours)
        if args.hours
        else explanation.worst_recent_hours(features)
    )
    explanation.explain_hours(features, deployment.models, hours).write.parquet(
        args.output
    )
    return {"cities": spark.read.parquet(args.output).select("city").distinct().count()}


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the deployed model's feature importances over each city's latest hours."""
    deployment = Deployment(spark, args.home)
    model = deployment.models.load()
    background = deployment.models.load_background()
    shapley.recent_importance(deployment.store.read(), model, background).write.parquet(
        args.output
    )
    return {"model_name": model.name}


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Check the integrity of a Parquet table, grouped by batch_id if that column exists."""
    df = spark.read.parquet(args.input)
    result = audit.audit(df, ["batch_id"] if "batch_id" in df.columns else [])
    result.batches.write.parquet(args.output)
    failed_count = spark.read.parquet(args.output).filter("NOT passed").count()
    return {"problems": result.problems, "failed_batches": failed_count}


def _run_report(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the exploratory data analysis report for the feature store."""
    features = Deployment(spark, args.home).store.read()
    return exploration.write_store_report(features, args.output).first().asDict()


def _status(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Summarise the training history and its trends."""
    summary = monitoring.build_history_report(
        Deployment(spark, args.home).history.read()
    ).first()
    return summary.asDict() if summary else {"total_runs": 0}


JOBS: dict[str, tuple[Job, str]] = {
    "fetch": (
        _run_fetch,
        "air-url weather-url fetches registry cities days forecast-days",
    ),
    "ingest": (_run_ingest, "fetches home registry cities"),
    "backfill": (_run_backfill, "fetches home registry days city"),
    "stream": (_run_stream, "fetches home registry interval batch-bytes accept-behind"),
    "import": (_run_import, "input home"),
    "train": (_run_train, "home min-r2 max-rmse candidates"),
    "full": (
        _run_full_pipeline,
        "fetches home registry cities min-r2 max-rmse candidates",
    ),
    "ensure": (_run_ensure_model, "fetches home registry force candidates"),
    "forecast": (_run_forecast, "readings home output"),
    "serve": (_run_serve, "requests readings home registry output"),
    "explain": (_run_explain, "home output"),
    "explain-hours": (_run_explain_hours, "home hours output"),
    "audit": (_run_audit, "input output"),
    "report": (_run_report, "home output"),
    "status": (_status, "home"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result as a single line of JSON."""
    parser = argparse.ArgumentParser(prog="hazecast")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    try:
        print(json.dumps(args.job(build_session(), args), default=str))
    except JobPreconditionFailed as exc:
        parser.exit(1, f"{exc}\n")


if __name__ == "__main__":
    main()
