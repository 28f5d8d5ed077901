"""Test Hilbert curve invariants, and nearest-neighbour search against brute force."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm import neighbours, queries
from hazecast.llm.curves import hilbert_index
from hazecast.llm.neighbours import (
    CurveIndex,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from hazecast.session import create_small_df
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [n for n in np.lexsort((ids, -scores))[: k + 1] if ids[n] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)]
    return rows


def compute_recall(actual: list, expected: list) -> float:
    """Return recall, counting a neighbour as a match only if its score is exactly equal too."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    retrieved, relevant = (
        {(query_id, *match) for query_id, _, *match in rows}
        for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (12, 1)])
def test_hilbert_curve_visits_every_point_once_in_unit_steps(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert (
        compute_recall(queries.nearest_vectors(spark, sample_dir).collect(), expected)
        >= 0.9
    )


def clustered_vectors() -> dict[int, list]:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (6000, 32)
    )
    return dict(enumerate(points.tolist()))


def test_clustered_vectors_need_only_narrow_ranges(spark):
    vectors = clustered_vectors()
    vectors_df = filter_valid_vectors(
        create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    )
    index = CurveIndex.fit(
        vectors_df.filter("id % 10 = 1"),
        vectors_df,
        k=10,
        recall=0.95,
        curves=4,
        seed=0,
    )
    assert 3 * 4 * index.width < 0.1 * len(vectors)
    holdout_df = vectors_df.filter("id % 30 = 0")
    actual = index.search(holdout_df, vectors_df, 10, tile_rows=20_000).collect()
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 6000, 30), 10))
        >= 0.9
    )


def test_range_width_can_be_one_when_boundaries_are_sparse(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FEWEST_MARKS", 8)
    monkeypatch.setattr(neighbours, "VECTORS_PER_MARK", 200)
    vectors = clustered_vectors()
    vectors_df = filter_valid_vectors(
        create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    )
    index = CurveIndex.fit(
        vectors_df.filter("id % 10 = 1"), vectors_df, k=3, recall=0.95, curves=4, seed=0
    )
    assert (index.marks.shape, index.width) == ((4, 30), 1)
    actual = index.search(
        vectors_df.filter("id % 30 = 0"), vectors_df, 3, tile_rows=20_000
    ).collect()
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 6000, 30), 3))
        >= 0.9
    )


def test_min_range_fraction_shrinks_as_table_grows():
    sizes = [10**5, 10**6, 10**7, 10**8, 10**9]
    fractions = [
        neighbours.min_range_width(size, 20) / neighbours.max_boundary_count(size)
        for size in sizes
    ]
    assert (np.diff(fractions) < 0).all() and fractions[-1] < 1e-5
    assert neighbours.max_boundary_count(10**12) == neighbours.MOST_MARKS
    assert (
        neighbours.min_range_width(0, 20) == neighbours.min_range_width(10**5, 20) == 22
    )


def test_identical_vectors_in_small_tiles_break_ties_by_smaller_id(spark):
    vectors = {n: [1.0, 2.0] if n % 2 else [n % 5 - 2.5, n % 7] for n in range(90)}
    vectors_df = create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df, k=6, recall=1, curves=2, tile_rows=25
    ).collect()
    assert sorted(actual) == brute_force_neighbours(vectors, vectors, 6)


def test_handles_invalid_duplicate_and_short_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    records = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (3, [0.0, -2.0]),
        (3, [-5.0, 0.0]),
    ]
    records += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.with_conflicting_columns(
        create_small_df(spark, records, VECTORS_SCHEMA), "id", "vector", "score"
    )
    actual = find_nearest_neighbours(
        vectors_df.filter("vec_id <> 3"), vectors_df
    ).collect()
    assert sorted(actual) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -2.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
    ]


def test_handles_edge_case_and_empty_tables(spark, odd_corpus_dir, empty_corpus_dir):
    assert queries.nearest_vectors(spark, empty_corpus_dir).isEmpty()
    records = pq.read_table(f"{odd_corpus_dir}/embeddings.parquet").to_pylist()
    valid_vectors = {
        r["vec_id"]: r["embedding"]
        for r in records
        if r["vec_id"] % 80 in (0, 10, 60, 70)
    }
    expected = brute_force_neighbours(
        valid_vectors, [n for n in valid_vectors if n % 20 == 0], 20
    )
    assert sorted(queries.nearest_vectors(spark, odd_corpus_dir).collect()) == expected
