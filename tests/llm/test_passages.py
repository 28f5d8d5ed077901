"""Test suffix sorting against Python's sort, and passage deduplication against brute force."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import passages, queries
from hazecast.llm.passages import remove_repeated_passages
from hazecast.llm.suffixes import sort_suffixes
from tests.llm import corpus


def as_arrays(entries: list[tuple[int, bytes]]) -> tuple[np.ndarray, ...]:
    padded = np.frombuffer(
        b"".join(text.ljust(9, b"\xff") for _, text in entries), np.uint8
    )
    lengths = [len(text) for _, text in entries]
    groups = [group for group, _ in entries]
    return padded.reshape(-1, 9), np.int64(lengths), np.int64(groups)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.text("\0a", max_size=9).map(str.encode)))
)
def test_suffix_sort_is_stable_and_returns_common_prefix_lengths(entries):
    order, lcp = sort_suffixes(*as_arrays(entries))
    assert list(order) == sorted(range(len(entries)), key=entries.__getitem__)
    pairs = itertools.pairwise([(-1, b""), *sorted(entries)])
    assert list(lcp) == [
        len(os.path.commonprefix([a, b])) if group_a == group_b else -1
        for (group_a, a), (group_b, b) in pairs
    ]


def test_suffix_sort_detects_hash_collision_and_retries():
    # With base 1, the hash is the sum of the bytes.
    arrays = as_arrays([(0, b"bax"), (0, b"abx"), (0, b"aby")])
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(*arrays, bases=[1])
    order, lcp = sort_suffixes(*arrays, bases=[1, 1_000_003])
    assert (list(order), list(lcp)) == ([1, 2, 0], [-1, 2, 0])


def brute_force_passages(rows: list[tuple], length: int) -> list[tuple]:
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in rows
    ]
    first_seen, results = {}, []
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for doc_id, sort_key, data in docs:
        spans = []
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                should_merge = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if should_merge else start, start + length)
                )
        boundaries = [0, *itertools.chain(*spans), len(data)]
        retained = b"".join(
            data[start:end] for start, end in itertools.batched(boundaries, 2)
        )
        results.append((doc_id, len(data), spans, retained))
    return results


def assert_matches_brute_force(
    docs_df, rows: list[tuple], length: int, **options: int
) -> None:
    result_rows = remove_repeated_passages(docs_df, length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_passages(rows, length), key=repr
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_report_matches_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_passages(
            corpus.read_texts(data_dir).items(), 50
        )
    ]
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )


def test_removes_50_byte_matches_but_not_shorter_or_split_across_documents(spark):
    shared = "".join(map(str, range(10, 35)))
    texts = [f"<{shared}>{shared}", f"[{shared}]", f"({shared[:49]}", f"{shared[49:]})"]
    actual = corpus.collect_by_doc_id(
        remove_repeated_passages(corpus.documents(spark, texts)), "kept"
    )
    assert [actual[n].decode() for n in range(4)] == [texts[0], "[]", *texts[2:]]


@pytest.mark.parametrize(
    ("length", "hot_count"), [(50, 10**6), (50, 3), (7, 20), (2, 0)]
)
def test_spliced_texts_over_many_blocks_with_and_without_hot_seeds(
    spark, length, hot_count
):
    rng = random.Random(length)
    source_text = (
        "".join(rng.choices("ab\0é", k=1500)) + "a" * 200 + "ab" * 100 + "\0" * 100
    )

    def generate_spliced_text() -> str:
        starts = rng.choices(range(len(source_text)), k=rng.randint(0, 5))
        return "".join(
            source_text[start : start + rng.randint(1, 3 * length)] for start in starts
        )

    rows = [(rng.randint(-40, 200), generate_spliced_text()) for _ in range(150)]
    rows += [(None, source_text), (None, source_text), (3, None), *rows[:5]]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "content", "target", "kept"
    )
    assert_matches_brute_force(
        docs_df, rows, length, block_bytes=3000, hot_count=hot_count
    )


def test_large_bucket_gives_same_result_when_processed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(passages, "_FRAGMENTS_AT_ONCE", 40)
    rows = [
        (n, f"{corpus.prose(9, 100 + n)} {corpus.prose(10 + n, n % 7)}")
        for n in range(60)
    ]
    assert_matches_brute_force(
        corpus.create_documents_df(spark, rows), rows, 50, block_bytes=6000
    )


def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds():
    corpus_sizes = [0, 4 << 30, 16 << 30, 64 << 30, 256 << 30, 100 << 40]
    assert [passages.choose_block_bytes(size) >> 20 for size in corpus_sizes] == [
        4,
        4,
        8,
        16,
        16,
        16,
    ]


def test_texts_are_shuffled_only_once(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
