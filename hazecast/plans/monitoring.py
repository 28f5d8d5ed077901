"""Monitoring reports on each deployment's training history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    inline,
    lit,
    map_filter,
    max_by,
    min_by,
    struct,
    when,
)

from hazecast.functions.times import minute_text
from hazecast.functions.trailing import rolling_first, previous_value
from hazecast.operators.metrics import TREND_RUNS, QualityGate, trend
from hazecast.operators.selection import keep_last_per_key, get_top_n_per_group
from hazecast.operators.series import Series
from hazecast.schemas import METRICS, RUN_ORDER, TRAINING_RUNS_SCHEMA
from hazecast.sources import exports


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest run for each deployment."""
    return keep_last_per_key(runs_df, ["deployment_id"], RUN_ORDER)


def compute_metric_trends(
    runs_df: DataFrame, window_size: int = TREND_RUNS
) -> DataFrame:
    """Compare each run's metrics with the first run in a rolling window of ``window_size`` runs.

    The window includes the current run. A deployment's first run has no baseline and no trend.
    """
    baselines = {
        f"{metric}_baseline": rolling_first(metric, window_size) for metric in METRICS
    }
    series = Series.of(runs_df, ["deployment_id"], RUN_ORDER)
    with_baselines_df = series.trailing(
        earlier_run=previous_value("run_id"), **baselines
    ).rows
    has_previous_run = col("earlier_run").isNotNull()
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            "deployment_id",
            when(has_previous_run, col(baseline_col)).alias("baseline_value"),
            col(metric).alias("latest_value"),
            when(has_previous_run, trend(metric, baseline_col, metric)).alias("trend"),
        )
        for metric, baseline_col in zip(METRICS, baselines)
    )
    return with_baselines_df.select("run_id", inline(array(*metric_structs)))


def build_history_report(
    runs_df: DataFrame, gate: QualityGate = QualityGate(), window_size: int = TREND_RUNS
) -> DataFrame:
    """Report run statistics, recent trends and the latest quality gate result per deployment."""
    model_stats_df = runs_df.groupBy("deployment_id", "model_name").agg(
        count("*").alias("runs"),
        F.min("timestamp").alias("first_run"),
        F.max("timestamp").alias("last_run"),
        F.min("rmse").alias("best_rmse"),
        F.max("r2").alias("best_r2"),
        *(
            F.expr(f"struct(sum({m}) AS total, count({m}) AS n) AS {m}")
            for m in ("rmse", "r2")
        ),
    )
    deployment_stats_df = model_stats_df.groupBy("deployment_id").agg(
        F.sum("runs").alias("total_runs"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        F.min("best_rmse").alias("best_rmse"),
        F.max("best_r2").alias("best_r2"),
        *(
            F.expr(f"try_divide(sum({m}.total), sum({m}.n)) AS avg_{m}")
            for m in ("rmse", "r2")
        ),
        F.expr("min_by(model_name, struct(-runs, model_name)) AS most_common_model"),
    )
    recent_runs_df = get_top_n_per_group(
        runs_df, ["deployment_id"], [desc(c) for c in RUN_ORDER], window_size, "age"
    )
    latest_vs_baseline_df = recent_runs_df.groupBy("deployment_id").agg(
        (count("*") > 1).alias("has_past"),
        *(min_by(m, "age").alias(m) for m in ("rmse", "r2")),
        *(max_by(m, "age").alias(f"{m}_baseline") for m in ("rmse", "r2")),
    )
    trend_cols = (
        when(col("has_past"), trend(m, f"{m}_baseline", m)).alias(f"{m}_trend")
        for m in ("rmse", "r2")
    )
    latest_passed = col("passed").alias("latest_passed")
    latest_status_df = gate.judge(latest_vs_baseline_df).select(
        "deployment_id", *trend_cols, latest_passed
    )
    return deployment_stats_df.join(latest_status_df, "deployment_id")


def build_model_catalog(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """List each deployment's current model with its training metadata and non-null metrics."""
    metrics_map = create_map(*(expr for m in METRICS for expr in (lit(m), col(m))))
    return get_latest_runs(runs_df).select(
        "deployment_id",
        "run_id",
        "model_name",
        col("feature_count").alias("features_count"),
        col("sample_count").alias("training_samples"),
        map_filter(metrics_map, lambda _, value: value.isNotNull()).alias("metrics"),
        col("timestamp").alias("last_trained"),
        registry_df.agg(count("*")).scalar().alias("supported_city_count"),
    )


def export_history(runs_df: DataFrame, path: str) -> DataFrame:
    """Write all runs as CSV, sorted by deployment and then oldest first, and read them back."""
    exports.write_csv(
        runs_df.select(*TRAINING_RUNS_SCHEMA.names), path, ["deployment_id", *RUN_ORDER]
    )
    return exports.read_csv(
        runs_df.sparkSession, path, TRAINING_RUNS_SCHEMA, required_text=["model_name"]
    )


def format_run_table(runs_df: DataFrame) -> DataFrame:
    """Format runs for display, numbered newest first per deployment, with times to the minute."""
    newest_first = Series.of(runs_df, ["deployment_id"], RUN_ORDER, descending=True)
    return newest_first.totals(runs="1").rows.select(
        "run_id",
        "deployment_id",
        col("runs_so_far").cast("int").alias("position"),
        minute_text("timestamp").alias("training_time"),
        "model_name",
        *METRICS,
        "sample_count",
        "feature_count",
    )
