"""Model interfaces for scoring, explanation and persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame

from hazecast.errors import FeatureMismatch
from hazecast.sources.files import Folder


class Predictor(Protocol):
    """Any object that adds a ``prediction`` column, such as a fitted MLlib pipeline."""

    def transform(self, df: DataFrame, /) -> DataFrame: ...


class Regressor(ABC):
    """Base class for predictors that have named features and can be saved."""

    kind: ClassVar[str]
    features: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        require_features(df, self.features)
        return df.withColumn("prediction", self.prediction())

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction expression, assuming all features are non-null."""

    @abstractmethod
    def write(self, directory: Folder) -> None: ...

    @classmethod
    @abstractmethod
    def read(cls, directory: Folder, features: tuple[str, ...]) -> Self: ...


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    columns = set(df.columns)
    if missing := [name for name in features if name not in columns]:
        raise FeatureMismatch(f"The rows lack features that the model needs: {missing}")
