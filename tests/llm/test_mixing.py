"""Test water-filling against an exact reference, and the invariants of document resampling."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from hazecast.llm import mixing, queries
from hazecast.session import create_small_df
from tests.llm import corpus

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes: dict, weights: dict) -> dict:
    targets, budget, remaining = {}, Fraction(sum(sizes.values())), set(sizes)
    while remaining:
        shares = {
            s: budget * weights[s] / sum(weights[r] for r in remaining)
            for s in remaining
        }
        capped = {source for source in remaining if shares[source] > 3 * sizes[source]}
        if not capped:
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in capped}
        budget, remaining = (
            budget - sum(targets[source] for source in capped),
            remaining - capped,
        )
    return targets


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_targets_are_exact_and_met_within_half_a_document(request, spark, data):
    data_dir = request.getfixturevalue(data)
    rows = queries.source_mix(spark, data_dir).collect()
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in corpus.read_texts(data_dir).items()
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts.items())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = exact_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        [(source_size, target)] = {(row.source_size, row.target) for row in source_rows}
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)


def test_capping_one_source_can_push_another_over_its_cap(spark):
    rows = [
        ("a", 10, 4.0),
        ("b", 100, 2.0),
        ("c", 890, 1.0),
        ("d", 0, 3.0),
        ("e", 5, 0.0),
    ]
    sources_df = create_small_df(
        spark, rows, "source string, source_size long, weight double"
    )
    for budget, expected in (
        (1000, [30, 300, 670, 0, 0]),
        (9000, [30, 300, 2670, 0, 0]),
    ):
        allocations = sorted(mixing.water_fill(sources_df, budget, 3).collect())
        assert [row.target for row in allocations] == pytest.approx(expected)


def test_skewed_source_plan_depends_on_seed_but_not_execution_strategy(
    spark, shuffling_spark
):
    rows = [(n, "w " * (n % 7), None if n % 3 else f"s{n % 12}") for n in range(9000)]

    def get_copy_counts(session, num_partitions, seed):
        docs_df = create_small_df(session, rows, DOCS_SCHEMA).repartition(
            num_partitions
        )
        weights_df = create_small_df(
            session, [(None, 2.0), ("s0", 1.0), ("s3", 0.5)], WEIGHTS_SCHEMA
        )
        return corpus.collect_by_doc_id(
            mixing.plan_mix(docs_df, weights_df, seed=seed), "copies"
        )

    assert (
        get_copy_counts(shuffling_spark, 5, 0)
        == get_copy_counts(spark, 1, 0)
        != get_copy_counts(spark, 1, 1)
    )


def test_mix_repeats_whole_rows_regardless_of_columns_and_ids(spark):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (None, "c", "rare"),
        (2, "d " * 20, "big"),
    ]
    rows += [(3, "e", "unlisted"), (4, "f", "broken"), (5, None, "empty")]
    docs_df = corpus.with_conflicting_columns(
        create_small_df(spark, rows, DOCS_SCHEMA), "size", "target", "copies"
    )
    weight_rows = [
        ("rare", 5.0),
        ("rare", 4.0),
        ("big", 1.0),
        ("broken", float("nan")),
        ("empty", 1.0),
    ]
    weights_df = create_small_df(
        spark, [*weight_rows, ("broken", None), ("absent", 7.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mixing.mix_corpus(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3, 2: 1}
    corpus.assert_passthrough_columns_preserved(mixing.plan_mix(docs_df, weights_df))


def test_rows_without_ids_still_meet_their_targets(spark):
    rows = [(None, f"text {n}", "big" if n % 4 else "small") for n in range(400)]
    weights_df = create_small_df(spark, [("big", 3.0), ("small", 2.0)], WEIGHTS_SCHEMA)
    mixed_df = mixing.mix_corpus(create_small_df(spark, rows, DOCS_SCHEMA), weights_df)
    assert Counter(row.source for row in mixed_df.collect()) == {
        "big": 240,
        "small": 160,
    }


def test_rejects_fractional_max_epochs(spark):
    docs_df = create_small_df(spark, [], DOCS_SCHEMA)
    weights_df = create_small_df(spark, [], WEIGHTS_SCHEMA)
    with pytest.raises(ValueError, match="whole number"):
        mixing.plan_mix(docs_df, weights_df, max_epochs=1.5)
