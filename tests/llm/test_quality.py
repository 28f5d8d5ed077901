"""Test the quality ledger against reference SQL, hand-written cases and labelled sample data."""

import pytest

from hazecast.llm import quality, queries
from hazecast.llm.queries_sql import QUALITY_LEDGER_SQL
from hazecast.session import create_small_df
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, documents, prose, words
from tests.support import assert_tables_equal


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_ledger_matches_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = corpus.run_sql(QUALITY_LEDGER_SQL, data_dir)
    assert_tables_equal(queries.quality_ledger(spark, data_dir), expected)


def test_counts_repeated_words_and_duplicate_lines(spark):
    texts = [
        "a a a",
        "a a a a",
        "x y z q x y z",
        "a b c\na b c d",
        "l\n\nl\n \n \nl\r\nl",
        None,
    ]
    ledger_df = quality.build_quality_ledger(documents(spark, texts))
    assert collect_by_doc_id(ledger_df, "n_repeat_words") == {
        0: 0,
        1: 4,
        2: 6,
        3: 6,
        4: 4,
        5: 0,
    }
    assert collect_by_doc_id(ledger_df, "n_dup_lines") == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 2,
        5: 0,
    }


def test_each_rule_sets_its_own_bit_and_passes_at_threshold(spark):
    phrase = prose(15, 1)
    cases = [
        (prose(50, 0), None),
        (prose(49, 0), "few_words"),
        (f"{phrase} {prose(30, 2)} {phrase}", None),
        (f"{phrase} {prose(29, 2)} {phrase}", "repeated_phrases"),
        (prose(50, 0) + "#" * 5, None),
        (prose(50, 0) + "#" * 6, "many_symbols"),
        (prose(60, 0) + "\nmenu" * 3, None),
        (prose(60, 0) + "\nmenu" * 4, "repeated_lines"),
        (" ".join(chr(0x4E00 + n) for n in range(50)), "short_words"),
        (" ".join(word * 5 for word in words(50, 0)), "long_words"),
        (prose(50, 0).upper(), "mostly_capitals"),
        (" ".join(f"n{n:03}" for n in range(50)), "few_letters"),
    ]
    ledger_df = quality.build_quality_ledger(
        documents(spark, [text for text, _ in cases])
    )
    expected = {
        doc_id: quality.RULE_BITS.get(rule, 0) for doc_id, (_, rule) in enumerate(cases)
    }
    assert collect_by_doc_id(ledger_df, "failed_rules") == expected


def test_policies_and_ablations_are_computed_from_rule_bitmask(spark):
    few_words, symbols, capitals = (
        quality.RULE_BITS[name]
        for name in ("few_words", "many_symbols", "mostly_capitals")
    )
    masks = [
        0,
        few_words,
        few_words | symbols,
        symbols,
        symbols,
        capitals | symbols | few_words,
        capitals | symbols,
    ]
    rows = [(doc_id, mask, 10**doc_id) for doc_id, mask in enumerate(masks)]
    ledger_df = create_small_df(
        spark, rows, "doc_id long, failed_rules long, n_words long"
    )
    passes_policy = collect_by_doc_id(
        quality.apply_policy(ledger_df, quality.BASE_POLICY), "kept"
    )
    assert [doc_id for doc_id in sorted(passes_policy) if passes_policy[doc_id]] == [
        0,
        3,
        4,
        6,
    ]
    ablations = {
        row.rule: row[2:]
        for row in quality.compute_rule_ablations(
            ledger_df, quality.MARKUP_POLICY
        ).collect()
    }
    assert ablations["many_symbols"] == (True, 5, 3, 1_011_000, few_words | capitals, 0)
    assert ablations["few_words"] == (True, 3, 1, 10, symbols | capitals, 0)
    assert ablations["mostly_capitals"] == (
        False,
        2,
        0,
        0,
        symbols | few_words,
        symbols,
    )
    assert ablations["long_words"] == (False, 0, 0, 0, None, None)
    assert quality.compute_rule_ablations(ledger_df.limit(0)).isEmpty()


def test_policy_agrees_with_quality_labels(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    ledger_df = queries.quality_ledger(spark, larger_sample_dir).filter(
        "NOT base_failed"
    )
    labelled_rows = (
        ledger_df.join(labels_df, "doc_id").select("quality", "kept").collect()
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        matches = [
            passed == bool(label)
            for true_label, passed in labelled_rows
            if true_label == label
        ]
        assert sum(matches) >= min_recall * len(matches) > 0


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, prose(60, 0)), (1, prose(60, 0)), (None, prose(60, 1)), (2, None)]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "n_words", "kept", "failed_rules"
    )
    ledger_df = quality.build_quality_ledger(docs_df)
    corpus.assert_passthrough_columns_preserved(ledger_df)
    assert sorted(row.n_words for row in ledger_df.collect()) == [0, 60, 60, 60]
    assert quality.filter_by_policy(docs_df).collect() == docs_df.collect()[:3]
