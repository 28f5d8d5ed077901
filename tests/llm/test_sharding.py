"""Test that the Feistel permutation is bijective and fully determines shard assignment."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions) == list(permutation.backward(positions)) == list(range(size))
    )


def test_permutation_shuffles_by_seed_without_lookup_table():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(10**15 + 7)
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError, match="from 0"):
        FeistelPermutation(5).forward(5)


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_shard_assignment_is_derived_from_row_number(request, spark, data):
    data_dir = request.getfixturevalue(data)
    texts = corpus.read_texts(data_dir)
    positions = FeistelPermutation(len(texts)).forward(np.arange(len(texts)))
    expected = []
    for row_number, doc_id in enumerate(sorted(texts)):
        content, (slot, shard) = texts[doc_id].encode(), divmod(
            positions[row_number], 24
        )
        assignment = ("rows", shard, slot, None, row_number)
        expected.append((doc_id, len(content) + 8, zlib.crc32(content), *assignment))
    assert sorted(queries.shuffled_shards(spark, data_dir).collect()) == expected


def test_assignment_of_ties_nulls_and_duplicates_is_independent_of_partitioning(spark):
    rows = [
        (n % 40 if n % 5 else None, f"t{n % 3}" if n % 7 else None) for n in range(500)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first = assign_shards(
        corpus.create_documents_df(spark, rows).coalesce(1), 7
    ).collect()
    second = assign_shards(
        corpus.create_documents_df(session, rows[::-1]).repartition(5), 7
    ).collect()
    assert set(first) == set(second)
    assert Counter(row[:2] for row in first) == Counter(rows)
    assert sorted((row.slot, row.shard) for row in first) == [
        divmod(n, 7) for n in range(500)
    ]


def test_written_shards_preserve_row_order(spark, tmp_path):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, map(str, range(50))), "shard", "position"
    )
    sharded_df = assign_shards(docs_df, 3)
    corpus.assert_passthrough_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert texts == [
            str(n) for n in FeistelPermutation(50).backward(np.arange(shard, 50, 3))
        ]
