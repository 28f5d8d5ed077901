"""Tests for tree ensembles trained on packed rows, the code path used for large tables."""

import numpy as np
import pyarrow as pa
import pytest
from hazecast.models.trees import TreeEnsemble, _pack_trees
from hazecast.schemas import MODEL_TREES_SCHEMA, TARGET
from hazecast.session import create_small_df
from tests.support import hour

ROWS = 3_000
COLUMNS = ["smooth", "few", "mostly_zero", "stuck"]
PACKED_OPTIONS = {"features": COLUMNS, "packed_from": 0, "rows_per_shard": (400, 4_000)}


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=ROWS)
    discrete = rng.integers(7, size=ROWS)
    sparse = np.where(rng.random(ROWS) < 0.7, 0, rng.normal(size=ROWS))
    label = (
        30 * np.sin(2 * continuous) + discrete**2 + 9 * sparse + rng.normal(size=ROWS)
    )
    keys = {
        "city": ["A", "B", None] * (ROWS // 3),
        "time": [hour(n // 6) for n in range(ROWS)],
    }
    features = dict(zip(COLUMNS, (continuous, discrete, sparse, np.full(ROWS, 0.1))))
    return spark.createDataFrame(pa.table(keys | features | {TARGET: label})).coalesce(
        2
    )


def test_packed_nodes_route_ties_and_missing_values_left_in_every_chunk(spark):
    nodes = [
        (0, 0, "a", 1.5, 7, 2, 0.0, 3),
        (0, 7, "", 0.0, -1, -1, 10.0, 1),
        (0, 2, "b", -2.0, 4, 3, 0.0, 2),
        (0, 4, "", 0.0, -1, -1, 20.0, 1),
        (0, 3, "", 0.0, -1, -1, 30.0, 1),
        (5, 0, "", 0.0, -1, -1, 2.0, 3),
    ]
    packed = _pack_trees(
        TreeEnsemble(
            create_small_df(spark, nodes, MODEL_TREES_SCHEMA), ["a", "b"]
        ).flat,
        2,
    )
    above_threshold = np.nextafter(1.5, 2)
    rows = [
        (1.5, 9),
        (np.nan, 9),
        (-np.inf, 9),
        (above_threshold, -2),
        (above_threshold, np.nan),
        (np.inf, -1.9),
    ]
    assert list(packed.predict(np.array(rows * 2_000))) == [6, 6, 6, 11, 11, 16] * 2_000
    assert packed.nodes.nbytes + packed.value.nbytes == 16 * len(nodes)
