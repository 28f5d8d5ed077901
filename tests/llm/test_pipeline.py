"""Test the corpus pipeline stage by stage, and end to end on edge-case tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import create_df

# Fake credential, used only for testing.
LEAKED_SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def test_each_stage_transforms_previous_stage_output(spark, vocabulary, tmp_path):
    clean_texts = [corpus.prose(100, seed) for seed in range(100, 110)]
    texts = [
        *clean_texts,
        f"{clean_texts[0]} again",
        clean_texts[1],
        f"{corpus.prose(97, 5)} {LEAKED_SECRET}",
        "too short",
    ]
    data_dir = corpus.write_corpus(tmp_path, [*texts, None, clean_texts[2].upper()])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = corpus.with_conflicting_columns(
        docs_df, "kept", "class_id", "secrets", "size", "copies", "token_ids"
    )
    schema, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        results.append(
            pq.read_table(f"{data_dir}/{name}").sort_by("doc_id").to_pydict()
        )
    filtered, deduplicated, redacted, mixed, encoded = results

    assert filtered["doc_id"] == list(range(13))
    assert deduplicated["doc_id"] == redacted["doc_id"] == [*range(10), 12]
    assert redacted["text"] == [
        *clean_texts,
        f'{corpus.prose(97, 5)} token = "[REDACTED]"',
    ]
    assert redacted["n_chars"] == list(map(len, redacted["text"]))
    # Eleven 100-word documents are allocated across sources with weights 5, 2, 1, 5 and 2.
    sources = sorted(
        set(redacted["source"]), key=lambda source: (source is None, source)
    )
    assert [mixed["source"].count(source) for source in sources] == [4, 1, 1, 4, 1]
    assert encoded["token_ids"] == vocabulary.to_tiktoken().encode_ordinary_batch(
        mixed["text"]
    )
    assert all(encoded["lossless"]) and encoded["n_tokens"] == list(
        map(len, encoded["token_ids"])
    )
    corpus.assert_passthrough_columns_preserved(docs_df)


@pytest.mark.parametrize(
    ("data", "kept"), [("odd_corpus_dir", {10, 11, 16}), ("empty_corpus_dir", set())]
)
def test_pipeline_end_to_end(request, spark, data, kept):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(data)).collect()
    assert {row.doc_id for row in rows} == kept and all(row.lossless for row in rows)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.apply_quality_rules, {1: 2, None: 1}),
        (corpus_pipeline.drop_near_duplicates, {1: 1, None: 1, 2: 1}),
        (corpus_pipeline.redact_secrets, {1: 2, None: 1, 2: 1, 3: 1}),
        (corpus_pipeline.mix_sources, {1: 2, None: 1, 2: 1, 3: 1}),
        (corpus_pipeline.encode_tokens, {1: 2, None: 1, 2: 1, 3: 1}),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, stage, ids):
    text = corpus.prose(60, 0)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "")]
    docs_df = create_df(
        spark, ({"doc_id": n, "text": t} for n, t in rows), corpus.TABLES["documents"]
    )
    assert Counter(row.doc_id for row in stage(spark, docs_df, "").collect()) == ids
