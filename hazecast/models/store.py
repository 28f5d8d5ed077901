"""Versioned model storage shared by training and serving."""

import logging
import platform
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

import hazecast
from hazecast.errors import ModelUnavailable
from hazecast.models.base import Regressor
from hazecast.models.linear import LinearModel
from hazecast.models.networks import Network
from hazecast.models.trees import TreeEnsemble
from hazecast.sources.files import Folder

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
BACKGROUND_FILE = "background.json"

_MODEL_TYPES = {model.kind: model for model in (LinearModel, TreeEnsemble, Network)}
_MODEL_LOAD_ERRORS = (Py4JJavaError, PySparkException, ValueError, KeyError, TypeError)


@dataclass(frozen=True)
class SavedModel:
    """A named predictor with the medians used to impute missing feature values."""

    name: str
    model: Regressor
    medians: dict[str, float] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    sample_count: int | None = None
    trained_at: datetime | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.model.features

    @property
    def facts(self) -> dict:
        """JSON-serialisable model metadata."""
        return {
            "name": self.name,
            "kind": self.model.kind,
            "feature_count": len(self.features),
            "sample_count": self.sample_count,
            "metrics": self.metrics,
            "trained_at": self.trained_at and self.trained_at.isoformat(),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


class ModelStore:
    """A directory of numbered model versions, where the latest is used for serving.

    New versions are published atomically: readers never see a partially written model, and jobs
    still scoring with the previous version keep access to its files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def save(
        self, saved_model: SavedModel, background: np.ndarray | None = None
    ) -> str:
        """Publish a new model version, with optional background data for its explainer."""
        staging_dir = Folder(self.spark, self.folder.pending())
        saved_model.model.write(staging_dir)
        if background is not None:
            staging_dir.write_json(BACKGROUND_FILE, background.tolist())
        versions = {
            "hazecast": hazecast.__version__,
            "spark": self.spark.version,
            "python": platform.python_version(),
        }
        details = {
            "features": saved_model.features,
            "medians": saved_model.medians,
            "versions": versions,
        }
        staging_dir.write_json(MANIFEST_FILE, saved_model.facts | details)
        return self.folder.publish_version(staging_dir.path)

    def load(self) -> SavedModel:
        """Load the latest model. Raise ``ModelUnavailable`` if it is missing or unreadable."""
        version_dir = self._current()
        try:
            manifest = version_dir.read_json(MANIFEST_FILE)
            model = _MODEL_TYPES[manifest["kind"]].read(
                version_dir, tuple(manifest["features"])
            )
            trained_at = manifest.get("trained_at")
            return SavedModel(
                manifest["name"],
                model,
                manifest["medians"],
                manifest["metrics"],
                manifest.get("sample_count"),
                trained_at and datetime.fromisoformat(trained_at),
            )
        except _MODEL_LOAD_ERRORS as exc:
            raise ModelUnavailable(
                f"The model in {version_dir.path} cannot be read."
            ) from exc

    def load_background(self) -> np.ndarray | None:
        """Return the latest model's explainer background data, or None if missing or unreadable."""
        try:
            version_dir = self._current()
            background = np.array(version_dir.read_json(BACKGROUND_FILE), dtype=float)
            feature_count = len(version_dir.read_json(MANIFEST_FILE)["features"])
        except (ModelUnavailable, *_MODEL_LOAD_ERRORS):
            log.info("There is no readable explainer data in %s.", self.folder.path)
            return None
        return background if background.shape[1:] == (feature_count,) else None

    def is_usable(self) -> bool:
        """Return whether both the latest model and its background data can be loaded."""
        try:
            self.load()
        except ModelUnavailable:
            return False
        return self.load_background() is not None

    def _current(self) -> Folder:
        path = self.folder.latest_version()
        if path is None:
            raise ModelUnavailable(f"No model has been saved in {self.folder.path}.")
        return Folder(self.spark, path)
