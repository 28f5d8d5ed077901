"""Test MinHash collision rates, and near-duplicate clusters against an all-pairs comparison."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import darts, near_duplicates, queries
from hazecast.llm.components import find_connected_components
from hazecast.llm.near_duplicates import NearDuplicateDetector
from hazecast.session import create_small_df
from tests.llm import corpus


def bag_of(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {key: round(64 + 64 * math.log10(n)) / 64 for key, n in counts.items()}
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return overlap and overlap / (a.total() + b.total() - overlap)


def classes_of(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts: dict) -> dict:
    bags = {doc_id: bag_of(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(bags, 2)
    return classes_of(
        bags, ((a, b) for a, b in pairs if jaccard_similarity(bags[a], bags[b]) >= 0.8)
    )


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize("elements", [1, 20, 30_000])
def test_minhash_collision_rate_matches_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).uniform(0.05, 3, (2, elements))
    shingles = np.tile(
        np.random.default_rng(0).integers(2**63, size=elements, dtype=np.uint64), 2
    )
    bags = darts.ShingleBags(np.repeat([0, 1], elements), shingles, weights.ravel())
    first, second = darts.compute_minhash_signatures(bags, 4000)
    exact_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(exact_jaccard, abs=0.03)
    assert darts.compute_weighted_jaccard(bags, 1)[0, 0] == pytest.approx(exact_jaccard)


def test_similarities_are_exact_and_signatures_are_batch_independent():
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS] + [
        "again and " * 30,
        "A a\ta  A",
        "one\0",
    ]
    bags = darts.shingle(pa.array(texts * 2), 5, "log")
    reference_bags = list(map(bag_of, texts))
    expected = [
        [jaccard_similarity(a, b) for b in reference_bags] for a in reference_bags
    ]
    assert darts.compute_weighted_jaccard(bags, len(texts)).tolist() == expected
    unbatched = [
        darts.compute_minhash_signatures(darts.shingle(pa.array([text]), 5, "log"), 16)[
            0
        ]
        for text in texts
    ]
    assert (darts.compute_minhash_signatures(bags, 16) == unbatched * 2).all()


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(40), 40)))
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    actual = find_connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).table.collect()
    expected = classes_of(range(400), edges)
    assert dict(actual) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_clusters_match_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = queries.near_duplicate_classes(spark, data_dir).collect()
    assert sorted(actual) == sorted(
        brute_force_clusters(corpus.read_texts(data_dir)).items()
    )


def test_no_edges_are_lost_when_large_buckets_span_many_tiles(shuffling_spark):
    variants = [corpus.words(120, 0), corpus.words(120, 1)]
    for seed in range(250):
        variants.append(
            replace_random_words(random.Random(seed).choice(variants), seed % 5, seed)
        )
    texts = [" ".join(variant) for variant in variants]
    texts += [
        f"{corpus.prose(100, 2)} {corpus.prose(5 + seed, seed)}"
        for seed in range(3, 40)
    ]
    # Add one pair exactly at the similarity threshold and one just below it.
    texts += itertools.starmap(corpus.prose, [(104, 50), (84, 50), (104, 51), (83, 51)])
    docs_df = corpus.documents(shuffling_spark, texts)
    actual = corpus.collect_by_doc_id(
        NearDuplicateDetector(tile_bytes=30_000).classify(docs_df), "class_id"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert [len(texts) - actual[len(texts) - n] for n in (4, 3, 2, 1)] == [4, 4, 2, 1]


def test_documents_that_share_only_a_passage_are_never_compared(spark, monkeypatch):
    texts = [
        f"{corpus.prose(100, 0)} no{n} {corpus.prose(30, n)}" for n in range(1, 400)
    ]
    compared_ids = set()

    def spy_on_anchors(bucket_members_df, find_anchors=near_duplicates._anchors):
        compared_ids.update(row.node for row in bucket_members_df.collect())
        return find_anchors(bucket_members_df)

    monkeypatch.setattr(near_duplicates, "_anchors", spy_on_anchors)
    docs_df = corpus.documents(spark, [*texts, f"{texts[7]} again"])
    duplicates_df = (
        NearDuplicateDetector(tile_bytes=10_000)
        .classify(docs_df)
        .filter("doc_id <> class_id")
    )
    assert corpus.collect_by_doc_id(duplicates_df, "class_id") == {
        399: 7
    } and compared_ids == {7, 399}


def test_deduplication_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_a = corpus.prose(80, 0)
    text_b = corpus.prose(80, 1)
    rows = [
        (-5, text_a),
        (-5, text_a),
        (None, text_a),
        (7, text_b),
        (3, f"{text_a} more"),
        (9, text_b),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "class_id", "node", "anchor"
    )
    assert Counter(NearDuplicateDetector().deduplicate(docs_df).collect()) == Counter(
        docs_df.collect()[1:4]
    )
