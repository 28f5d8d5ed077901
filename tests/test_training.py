"""Tests for train/test splitting, feature scaling, tree ensembles and model persistence."""

from pathlib import Path

import numpy as np
import pytest

from hazecast.errors import FeatureMismatch, ModelUnavailable, NotEnoughData
from hazecast.models.linear import LinearModel
from hazecast.models.preparation import Holdout, Scaler
from hazecast.models.scoring import score
from hazecast.models.store import BACKGROUND_FILE, MANIFEST_FILE, ModelStore, SavedModel
from hazecast.models.trees import TreeEnsemble
from hazecast.queries.features import holdout_split
from hazecast.schemas import FEATURE_STORE_SCHEMA, TARGET
from hazecast.session import create_small_df
from hazecast.sources.tables import read_table
from tests.support import create_df, hour


def labelled(spark, num_rows, label=1.0):
    rows = ({"city": "A", "time": hour(n), TARGET: label} for n in range(num_rows))
    return create_df(spark, rows, FEATURE_STORE_SCHEMA)


def test_holdout_is_about_20_percent_per_city_and_date(spark, larger_sample_dir):
    split_pdf = holdout_split(spark, larger_sample_dir).toArrow().to_pandas()
    for group_keys in (
        split_pdf["city"],
        split_pdf["time"].dt.date,
        np.zeros(len(split_pdf)),
    ):
        stats = (split_pdf["split"] == "test").groupby(group_keys).agg(["mean", "size"])
        stats = stats.query("size >= 100")
        assert ((stats["mean"] - 0.2).abs() <= 6 * np.sqrt(0.16 / stats["size"])).all()


def test_split_depends_on_seed_not_labels_or_partitioning(spark):
    def get_test_timestamps(df, seed):
        split_df = Holdout.draw(df, seed).assign(df)
        return {row.time for row in split_df.where("split = 'test'").collect()}

    df = labelled(spark, 100)
    repartitioned_df = labelled(spark, 100, label=7.0).repartition(5)
    assert (
        get_test_timestamps(df, 42)
        == get_test_timestamps(repartitioned_df, 42)
        != get_test_timestamps(df, 43)
    )
    assert all(
        0 < len(get_test_timestamps(labelled(spark, 10), seed)) < 10
        for seed in range(8)
    )


@pytest.mark.parametrize(("count", "label"), [(0, 1.0), (9, 1.0), (30, None)])
def test_holdout_rejects_too_few_labels(spark, count, label):
    with pytest.raises(NotEnoughData):
        Holdout.draw(labelled(spark, count, label))


def test_scaler_applies_fitted_statistics_to_new_rows(spark):
    schema = "x double, stuck double"
    scaler = Scaler.fit(
        create_small_df(spark, [(1.0, 0.1), (5.0, 0.1)], schema), ["x", "stuck"]
    )
    assert scaler.transform(create_small_df(spark, [(9.0, 2.1)], schema)).first() == (
        3,
        2,
    )


def test_ensemble_rejects_invalid_trees(spark, awkward_dir):
    nodes_df = read_table(spark, awkward_dir, "model_trees")
    for invalid_df in (nodes_df.where("false"), nodes_df.where("node <> 5")):
        with pytest.raises(ModelUnavailable):
            TreeEnsemble(invalid_df)
    with pytest.raises(FeatureMismatch):
        TreeEnsemble(nodes_df, ["hour"])


def test_store_loads_latest_model_despite_corrupt_background_data(spark, tmp_path):
    store = ModelStore(spark, tmp_path / "models")
    with pytest.raises(ModelUnavailable):
        store.load()
    for weight in (1.0, 2.0):
        model = SavedModel(
            "m", LinearModel(("pm10",), (weight,), 1.0, (0.0,)), {"pm10": 5.0}
        )
        version_dir = Path(store.save(model, np.ones((3, 1))))
    assert store.is_usable()
    # Simulate corruption with arbitrary file content.
    (version_dir / BACKGROUND_FILE).write_text("damaged on purpose")
    assert store.load_background() is None and not store.is_usable()
    scored_row = score(labelled(spark, 1), store.load()).first()
    assert (scored_row.pm10, scored_row.prediction) == (None, 11)
    with pytest.raises(FeatureMismatch):
        score(labelled(spark, 1).drop("pm10"), store.load())
    (version_dir / MANIFEST_FILE).write_text("{}")
    with pytest.raises(ModelUnavailable):
        store.load()
