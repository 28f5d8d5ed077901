"""Evaluation of deployed models and of served or stored forecasts."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    to_date,
    when,
    xxhash64,
)

from hazecast.errors import JobPreconditionFailed
from hazecast.functions.levels import hazard_level, compute_prediction_bounds
from hazecast.functions.trailing import rolling_first, previous_value
from hazecast.models.base import Predictor
from hazecast.models.preparation import ffill_bfill_by_city
from hazecast.models.scoring import score, score_history
from hazecast.operators.metrics import (
    TREND_RUNS,
    QualityGate,
    compute_regression_metrics,
    error_metric_aggs,
    trend,
)
from hazecast.operators.quality import VALID_RANGES
from hazecast.operators.readings import build_fetch_series
from hazecast.operators.selection import keep_last_per_key, union_by_name
from hazecast.operators.series import Series
from hazecast.operators.skew import HotGroups, salted_join
from hazecast.plans.forecasts import score_series
from hazecast.schemas import FETCH_ORDER, HOUR_KEY, METRICS, TARGET
from hazecast.session import run_concurrently, materialize

# Feature values for the (low, high) pollution scenarios.
POLLUTION_SCENARIO_VALUES = {
    "pm2_5": (20.0, 150.0),
    "pm25_roll6": (20.0, 150.0),
    "pm25_roll24": (20.0, 150.0),
    "pm10": (30.0, 200.0),
    "pm10_roll6": (30.0, 200.0),
    "pm10_roll24": (30.0, 200.0),
    "us_aqi": (50.0, 200.0),
    "european_aqi": (40.0, 150.0),
}


def _add_prediction_column(df: DataFrame, model: Predictor, name: str) -> DataFrame:
    return score(df, model).drop("hazard_level").withColumnRenamed("prediction", name)


def compare_models(
    store_df: DataFrame, models: Mapping[str, Predictor], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics per model and group in a single pass over the feature store.

    ``is_best`` marks the lowest RMSE. Ties are broken by the order of ``models``.
    """
    scored_df = ffill_bfill_by_city(store_df)
    for name, model in models.items():
        scored_df = _add_prediction_column(scored_df, model, name)
    unpivoted_df = scored_df.unpivot(
        [*keys, TARGET], list(models), "model_name", "prediction"
    )
    model_order = array_position(lit(list(models)), col("model_name"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy("rmse", model_order))
    return compute_regression_metrics(unpivoted_df, [*keys, "model_name"]).withColumn(
        "is_best", rank == 1
    )


def compute_daily_accuracy(
    store_df: DataFrame, model: Predictor, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Compute the model's daily regression metrics, quality gate result and RMSE trend."""
    scored_df = score_history(store_df, model).withColumn(
        "scored_date", to_date("time")
    )
    daily_series = Series.daily(
        compute_regression_metrics(scored_df, ["scored_date"]), "scored_date"
    )
    baseline_series = daily_series.trailing(
        baseline=rolling_first("rmse", TREND_RUNS), before=previous_value("scored_date")
    )
    rmse_trend = when(col("before").isNotNull(), trend("rmse", "baseline", "rmse"))
    return gate.judge(baseline_series.rows).select(
        "scored_date", "row_count", *METRICS, "passed", rmse_trend.alias("rmse_trend")
    )


def run_acceptance_checks(
    store_df: DataFrame, models: Mapping[str, Predictor]
) -> DataFrame:
    """Check that predictions are in range and increase from low to high pollution.

    Raises ``JobPreconditionFailed`` if rescoring the same rows gives different predictions.
    """
    inputs = materialize(ffill_bfill_by_city(store_df))
    checks = [
        partial(_check_model_acceptance, inputs, name, model)
        for name, model in models.items()
    ]
    results_df = union_by_name(run_concurrently(store_df.sparkSession, checks))
    return results_df.withColumn("passed", expr("out_of_range = 0 AND not_rising = 0"))


def _check_model_acceptance(
    inputs: DataFrame, name: str, model: Predictor
) -> DataFrame:
    fingerprint = bit_xor(xxhash64(*HOUR_KEY, "as_stored")).alias("fingerprint")
    scored_df = scenarios_df = _add_prediction_column(inputs, model, "as_stored")
    for i, scenario in enumerate(("as_clean", "as_dirty")):
        overrides = {
            feature: lit(values[i])
            for feature, values in POLLUTION_SCENARIO_VALUES.items()
        }
        scenarios_df = _add_prediction_column(
            scenarios_df.withColumns(overrides), model, scenario
        )
    result_df = materialize(
        scenarios_df.agg(
            lit(name).alias("model_name"),
            count("*").alias("row_count"),
            F.min("as_stored").alias("min_prediction"),
            F.max("as_stored").alias("max_prediction"),
            expr(
                f"count_if(NOT as_stored {VALID_RANGES['prediction']}) AS out_of_range"
            ),
            expr("count_if(as_dirty <= as_clean) AS not_rising"),
            fingerprint,
        )
    )
    if (
        scored_df.agg(fingerprint).collect()
        != result_df.select("fingerprint").collect()
    ):
        raise JobPreconditionFailed(
            f"The model {name!r} gave different predictions for the same rows."
        )
    return result_df.drop("fingerprint")


def _get_latest_reported_aqi(readings_df: DataFrame) -> DataFrame:
    """Return the latest non-null US AQI per city and hour as ``city, time, reported``."""
    reported_df = readings_df.select(
        *HOUR_KEY, *FETCH_ORDER, col("us_aqi").alias("reported")
    ).dropna()
    return keep_last_per_key(reported_df, HOUR_KEY, FETCH_ORDER).drop(*FETCH_ORDER)


def compute_error_by_lead_time(readings_df: DataFrame, model: Predictor) -> DataFrame:
    """Backtest forecasts against the observed AQI, by city and lead time in days."""
    is_forecast = col("time") > col("fetched_at")
    forecasts_df = score_series(build_fetch_series(readings_df), model).filter(
        is_forecast
    )
    forecasts_df = forecasts_df.selectExpr(
        *HOUR_KEY,
        "fetch_id",
        "prediction",
        "int(CAST(time - fetched_at AS INTERVAL DAY)) AS lead_day",
    )
    hot_keys = HotGroups.measure(readings_df.filter(is_forecast), HOUR_KEY)
    actuals_df = _get_latest_reported_aqi(readings_df.filter(~is_forecast))
    joined_df = salted_join(forecasts_df, actuals_df, hot_keys, ["fetch_id"])
    within_bounds = col("reported").between(
        *compute_prediction_bounds("prediction").values()
    )
    same_level = hazard_level("reported") == hazard_level("prediction")
    return joined_df.groupBy("city", "lead_day").agg(
        count("*").alias("forecasts"),
        *error_metric_aggs("prediction", "reported"),
        avg(within_bounds.cast("double")).alias("in_band_share"),
        avg(same_level.cast("double")).alias("same_level_share"),
    )


def compute_label_drift(store_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Compare each city's stored labels, which are never updated, with the latest reported AQI."""
    joined_df = store_df.select(*HOUR_KEY, TARGET).join(
        _get_latest_reported_aqi(readings_df), list(HOUR_KEY)
    )
    rmse, mae = error_metric_aggs(TARGET, "reported")
    return joined_df.groupBy("city").agg(
        count("*").alias("hours"),
        avg(col(TARGET) - col("reported")).alias("bias"),
        mae,
        rmse,
        count_if(hazard_level(TARGET) != hazard_level("reported")).alias(
            "level_changes"
        ),
    )
