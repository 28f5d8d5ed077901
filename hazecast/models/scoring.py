"""Score rows with any predictor, imputing null features but preserving the original values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hazecast.functions.levels import hazard_level
from hazecast.models.base import Predictor, require_features
from hazecast.models.preparation import ffill_bfill_by_city
from hazecast.schemas import FEATURES


def get_model_features(model: Predictor) -> Sequence[str]:
    """Return the model's feature list, defaulting to the feature table's ``FEATURES``."""
    return getattr(model, "features", FEATURES)


def get_fill_values(model: Predictor) -> Mapping[str, float]:
    """Return each feature's fill value: the median saved with the model, or 0 if there is none."""
    return dict.fromkeys(get_model_features(model), 0.0) | getattr(model, "medians", {})


def prepare_model_inputs(history_df: DataFrame, model: Predictor) -> DataFrame:
    """Forward- and backward-fill features per city, then apply the model's fill values."""
    require_features(history_df, get_model_features(model))
    return ffill_bfill_by_city(history_df, get_model_features(model)).fillna(
        get_fill_values(model)
    )


def get_latest_inputs(history_df: DataFrame, model: Predictor) -> DataFrame:
    """Return each city's latest ``prepare_model_inputs`` row, aggregating to avoid a full sort."""
    last_non_null_exprs = (
        expr(f"max_by(`{name}`, if(`{name}` IS NULL, NULL, time)) AS `{name}`")
        for name in get_model_features(model)
    )
    latest_df = history_df.groupBy("city").agg(
        F.max("time").alias("time"), *last_non_null_exprs
    )
    return latest_df.fillna(get_fill_values(model))


def score(df: DataFrame, model: Predictor) -> DataFrame:
    """Add ``prediction`` and ``hazard_level``, scoring each row independently."""
    return _score(df, model, lambda raw_df: raw_df.fillna(get_fill_values(model)))


def score_history(history_df: DataFrame, model: Predictor) -> DataFrame:
    """Add ``prediction`` and ``hazard_level`` to city histories, using ``prepare_model_inputs``."""
    return _score(history_df, model, lambda raw_df: prepare_model_inputs(raw_df, model))


def _score(
    df: DataFrame, model: Predictor, impute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    features = get_model_features(model)
    require_features(df, features)
    # Back up columns individually: a single struct makes optimiser constraints grow exponentially.
    with_backups_df = df.selectExpr(
        "*", *(f"`{name}` AS `_given_{name}`" for name in features)
    )
    restore_exprs = (
        f"`_given_{c}` AS `{c}`" if c in features else f"`{c}`" for c in df.columns
    )
    predictions_df = model.transform(impute(with_backups_df)).selectExpr(
        *restore_exprs, "prediction"
    )
    return predictions_df.withColumn("hazard_level", hazard_level("prediction"))
