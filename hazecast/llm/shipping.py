"""Broadcast models and vocabularies to executors that do not have this package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
