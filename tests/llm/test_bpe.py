"""Tests for BPE encoding against tiktoken and a naive reference, and for round-trip decoding."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import bpe, queries
from hazecast.llm.vocabulary import SINGLE_BYTES, Vocabulary
from hazecast.session import create_small_df
from tests.llm import corpus


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return vocabulary.to_tiktoken()


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, index = min(candidates)
        parts[index : index + 2] = [pairs[index]]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=16).map(str.encode), min_size=1),
)
def test_single_and_batched_merges_match_naive_reference(tokens, pieces):
    ranks = SINGLE_BYTES | {token: 256 + index for index, token in enumerate(tokens)}
    expected = [naive_bpe_merge(piece, ranks) for piece in pieces]
    assert [bpe.merge_piece(piece, ranks) for piece in pieces] == expected
    assert (
        bpe.merge_pieces(pa.array(pieces), 16, bpe.MergeTable(ranks)).to_pylist()
        == expected
    )


def test_rank_ties_merge_leftmost_pair_first():
    assert bpe.merge_piece(b"aaaaa", SINGLE_BYTES | {b"aa": 256}) == [
        256,
        256,
        ord("a"),
    ]


def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, library):
    codec = bpe.Codec(vocabulary)

    @settings(max_examples=300, deadline=None)
    @given(st.text() | st.text(" \n\t\x1c\x85 'stre1²é."))
    def check_round_trip(text):
        token_ids = codec.encode(pa.array([text], pa.string()))
        assert token_ids.to_pylist() == [library.encode_ordinary(text)]
        assert codec.decode(token_ids).to_pylist() == [text.encode()]

    check_round_trip()


def test_pretokenization_matches_tiktoken_across_unicode_ranges(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A000, 0x34000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    [token_ids] = bpe.Codec(vocabulary).encode(pa.array([text])).to_pylist()
    matches_tiktoken = token_ids == library.encode_ordinary(text)
    assert matches_tiktoken


def test_encodes_variable_length_pieces_over_multiple_rounds(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_ROUND_BYTES", 20_000)
    texts = ["".join(corpus.words(40, length))[:length] for length in range(140)]
    encoded = bpe.Codec(vocabulary).encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_round_trip_query_returns_expected_token_counts_and_hashes(
    request, spark, library, data
):
    data_dir = request.getfixturevalue(data)
    expected = []
    for doc_id, text in corpus.read_texts(data_dir).items():
        token_ids = library.encode_ordinary(text)
        hash_inputs = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(value).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)


def test_round_trip_query_encodes_each_text_once(spark, sample_dir, capsys):
    queries.bpe_round_trip(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("there_and_back") == 1


def test_decode_handles_nulls_unknown_ids_and_partial_utf8(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [
        None,
        [],
        [lead_byte_id],
        [lead_byte_id, None],
        [-1],
        [10**6],
        [lead_byte_id, lead_byte_id],
    ]
    tokens_df = create_small_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = corpus.collect_by_doc_id(bpe.decode(tokens_df, vocabulary), "decoded")
    assert decoded == dict(
        enumerate([None, b"", b"\xc3", None, None, None, b"\xc3\xc3"])
    )


def test_round_trip_handles_duplicate_rows_invalid_utf8_and_conflicting_columns(
    spark, vocabulary
):
    docs_df = spark.range(2).selectExpr(
        "bigint(NULL) AS doc_id", "string(x'41FF') AS text"
    )
    docs_df = corpus.with_conflicting_columns(docs_df, "token_ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    corpus.assert_passthrough_columns_preserved(result_df)
    assert [row.decoded for row in result_df.collect()] == [
        "A\N{REPLACEMENT CHARACTER}".encode()
    ] * 2


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
