"""SHAP and LIME explanations for the deployed models."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.explain import sampling, shapley, surrogate
from hazecast.models.base import Predictor
from hazecast.models.scoring import get_latest_inputs, prepare_model_inputs
from hazecast.queries.inputs import FOREST_MODEL, load_forest, load_linear, load_models
from hazecast.sources.tables import read_table


def _load_model_inputs(
    spark: SparkSession, data_dir: str, model: Predictor
) -> DataFrame:
    return prepare_model_inputs(read_table(spark, data_dir, "feature_store"), model)


def shap_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's SHAP values for every row of the feature table."""
    model = load_linear(spark, data_dir)
    explanations = shapley.explain(_load_model_inputs(spark, data_dir, model), model)
    return shapley.by_feature(explanations, model.features)


def shap_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's exact SHAP values for every row of the feature table."""
    model = load_forest(spark, data_dir)
    explanations = shapley.explain(_load_model_inputs(spark, data_dir, model), model)
    return shapley.by_feature(explanations, model.features).drop("feature_value")


def shap_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SHAP values for each city's latest hour, treating the forest as a black box."""
    model = load_forest(spark, data_dir)
    store = read_table(spark, data_dir, "feature_store")
    background = sampling.stored_background(store, model)
    explanations = sampling.explain_by_sampling(
        get_latest_inputs(store, model), model, background
    )
    shap_values = shapley.by_feature(
        explanations, model.features, ["city", "time", "prediction"]
    )
    return shap_values.select(
        "city", "feature", "time", "contribution", "base_value", "prediction"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top eight features by SHAP importance over the whole feature table."""
    models = load_models(spark, data_dir)
    return shapley.importance_by_model(
        _load_model_inputs(spark, data_dir, models[FOREST_MODEL]), models
    )


def recent_city_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features for each city's latest 100 linear predictions."""
    model = load_linear(spark, data_dir)
    return shapley.recent_importance(
        read_table(spark, data_dir, "feature_store"), model
    )


def lime_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's top eight features by LIME weight for each city's latest hour."""
    model = load_forest(spark, data_dir)
    return surrogate.explain_latest(_load_model_inputs(spark, data_dir, model), model)
