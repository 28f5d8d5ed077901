"""Regression metrics, model quality thresholds and metric trends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, when

from hazecast.functions.numbers import as_column
from hazecast.schemas import TARGET

# A trend compares the first and last of this many runs, and is stable between these two ratios.
TREND_RUNS = 5
TREND_RATIOS = (0.95, 1.05)
LOWER_IS_BETTER = ("rmse", "mae")


def error_metric_aggs(predicted: str, actual: str) -> list[Column]:
    """Build ``rmse`` and ``mae`` aggregates, clamping RMSE so rounding cannot put it below MAE."""
    error = f"({predicted} - {actual})"
    mae = f"avg(abs({error}))"
    rmse = f"greatest(sqrt(avg({error} * {error})), {mae})"
    return [expr(rmse).alias("rmse"), expr(mae).alias("mae")]


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str] = (), label: str = TARGET
) -> DataFrame:
    """Compute ``row_count, rmse, mae, r2`` for the ``prediction`` column in each group.

    A constant label has zero variance, so r2 is then set to 1 for a perfect fit and 0 otherwise.
    """
    mse = f"avg((prediction - {label}) * (prediction - {label}))"
    r2 = (
        f"if(min({label}) = max({label}), double(max(abs(prediction - {label})) = 0),"
        f" 1 - try_divide({mse}, var_pop({label})))"
    )
    return predictions.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *error_metric_aggs("prediction", label),
        expr(r2).alias("r2"),
    )


def trend(metric: str, baseline: Column | str, latest: Column | str) -> Column:
    """Classify a metric as ``improving``, ``degrading`` or ``stable``. Null inputs give ``stable``.

    Thresholds are ratios of the baseline, so an unchanged negative r2 counts as improving.
    """
    low, high = (as_column(baseline) * ratio for ratio in TREND_RATIOS)
    decreased = as_column(latest) < low
    increased = as_column(latest) > high
    improved, degraded = (
        (decreased, increased) if metric in LOWER_IS_BETTER else (increased, decreased)
    )
    return when(improved, "improving").when(degraded, "degrading").otherwise("stable")


@dataclass(frozen=True)
class QualityGate:
    """Accuracy thresholds for a model. Thresholds are inclusive, and a null metric fails."""

    min_r2: float = 0.5
    max_rmse: float = 50.0

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``r2_ok``, ``rmse_ok``, ``passed`` and one message per check. No rows are dropped."""
        checks = {
            "r2": (col("r2") >= self.min_r2, f"at least {self.min_r2:g}"),
            "rmse": (col("rmse") <= self.max_rmse, f"at most {self.max_rmse:g}"),
        }
        flags = {
            f"{name}_ok": condition.eqNullSafe(True)
            for name, (condition, _) in checks.items()
        }
        messages = [
            expr(
                f"concat('{name} is ', coalesce(string({name}), 'missing'), ', must be {requirement}: ',"
                f" if({name}_ok, 'passed', 'failed'))"
            )
            for name, (_, requirement) in checks.items()
        ]
        return metrics_df.withColumns(flags).withColumns(
            {"passed": expr(" AND ".join(flags)), "messages": array(*messages)}
        )
