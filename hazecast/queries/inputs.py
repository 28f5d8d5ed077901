"""Load the deployed models from a directory of input tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hazecast.errors import ModelUnavailable
from hazecast.models.base import Regressor
from hazecast.models.linear import LinearModel
from hazecast.models.trees import TreeEnsemble
from hazecast.sources.tables import read_table

HOURLY_MODEL = "hourly"
WHAT_IF_MODEL = "what_if"
FOREST_MODEL = "forest"


@contextmanager
def _wrap_load_errors(name: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as exc:
        raise ModelUnavailable(f"The model {name!r} cannot be loaded.") from exc


def load_linear(
    spark: SparkSession, data_dir: str, name: str = HOURLY_MODEL
) -> LinearModel:
    with _wrap_load_errors(name):
        return LinearModel.from_terms(read_table(spark, data_dir, "model_terms"), name)


def load_forest(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    with _wrap_load_errors(FOREST_MODEL):
        return TreeEnsemble(read_table(spark, data_dir, "model_trees"))


def load_models(spark: SparkSession, data_dir: str) -> dict[str, Regressor]:
    """Load the forest and linear models that score the feature table, keyed by name."""
    return {
        FOREST_MODEL: load_forest(spark, data_dir),
        HOURLY_MODEL: load_linear(spark, data_dir),
    }
