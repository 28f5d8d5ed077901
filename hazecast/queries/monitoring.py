"""Monitoring queries for training history and the accuracy of deployed models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.metrics import QualityGate
from hazecast.plans import evaluation, monitoring
from hazecast.queries.inputs import load_linear, load_models
from hazecast.session import make_scratch_path
from hazecast.sources.stored import RunHistory
from hazecast.sources.tables import read_table, read_tables


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all training runs to a new run history and return its contents."""
    history = RunHistory(spark, make_scratch_path(spark, "runs"))
    history.log(read_table(spark, data_dir, "training_runs"))
    return history.read()


def export_run_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run history to CSV and read it back, newest first within each deployment."""
    runs = read_table(spark, data_dir, "training_runs")
    return monitoring.format_run_table(
        monitoring.export_history(runs, make_scratch_path(spark, "history"))
    )


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each metric as improving, degrading or stable after every run."""
    return monitoring.compute_metric_trends(
        read_table(spark, data_dir, "training_runs")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run against the quality gate thresholds, with one message per check."""
    gate_results = QualityGate().judge(read_table(spark, data_dir, "training_runs"))
    return gate_results.select(
        "run_id",
        "deployment_id",
        "model_name",
        "r2_ok",
        "rmse_ok",
        "passed",
        "messages",
    )


def model_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training history, trends and the latest gate result in one row per deployment."""
    return monitoring.build_history_report(read_table(spark, data_dir, "training_runs"))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model currently served by each deployment."""
    return monitoring.build_model_catalog(
        *read_tables(spark, data_dir, "training_runs", "cities")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest and linear models' metrics per city and identify the better model."""
    models = load_models(spark, data_dir)
    return evaluation.compare_models(
        read_table(spark, data_dir, "feature_store"), models, ["city"]
    )


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's daily accuracy, with the quality gate result and trend."""
    model = load_linear(spark, data_dir)
    return evaluation.compute_daily_accuracy(
        read_table(spark, data_dir, "feature_store"), model
    )


def model_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's predictions are in range and higher for polluted than clean air."""
    models = load_models(spark, data_dir)
    return evaluation.run_acceptance_checks(
        read_table(spark, data_dir, "feature_store"), models
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and interval coverage of served forecasts by city and lead time in days."""
    model = load_linear(spark, data_dir)
    return evaluation.compute_error_by_lead_time(
        read_table(spark, data_dir, "readings"), model
    )


def stored_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each city's stored labels and the feed's latest values."""
    return evaluation.compute_label_drift(
        *read_tables(spark, data_dir, "feature_store", "readings")
    )
