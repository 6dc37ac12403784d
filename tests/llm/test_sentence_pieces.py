import hashlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyflow.llm import sentence_pieces
from tallyflow.llm.kernels.merges import MergeTable, merge_symbols
from tallyflow.llm.queries import sentence_piece_round_trip
from tallyflow.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)
from tests.support.rows import make_df, collect_sorted


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(Path(piece_model).read_bytes())


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_lowest_cost_pair_merges_first_with_leftmost_tiebreak():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "ab": 2, "cd": 2, "abc": 4, "bcd": 3}) == [
        "a",
        "bcd",
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0😀x", max_size=12), max_size=8),
    st.dictionaries(
        st.text("ab\0😀", min_size=1, max_size=3), st.integers(0, 3), min_size=20
    )
    | st.just({}),
)
def test_batch_merge_matches_per_word_merge(words, costs):
    table = MergeTable(costs)
    symbols, offsets = table.merge(words)
    merged = [
        list(map(table.text_of, symbols[start:end])) for start, end in pairwise(offsets)
    ]
    assert merged == [merge_symbols(word, costs) for word in words]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r.=-the<s>é文", max_size=80), min_size=1, max_size=5
    )
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts), 100).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, rows):
    assert codec.decode(pa.array(map(packed, rows)), 100).to_pylist() == [
        library.decode(ids) or "" for ids in rows
    ]


@pytest.mark.parametrize(
    "name, merging_nothing, text",
    [
        ("MergeTable", lambda costs: MergeTable({}), "the end"),
        ("merge_symbols", lambda word, _: [*word], "the" * 30),
    ],
)
def test_encode_mismatch_raises(piece_model, monkeypatch, name, merging_nothing, text):
    monkeypatch.setattr(sentence_pieces, name, merging_nothing)
    with pytest.raises(ValueError, match="encodes a text differently"):
        PieceCodec(Path(piece_model).read_bytes()).encode(pa.array([text]), 1)


def test_invalid_split_in_any_text_raises(piece_model):
    faulty_codec = PieceCodec(Path(piece_model).read_bytes())
    faulty_codec._may_cut[ord("t"), ord("h")] = True
    with pytest.raises(ValueError, match="encodes a text differently"):
        faulty_codec.encode(
            pa.array(["an end", "the end"]), sentence_pieces.DEFAULT_CHECK_EVERY
        )


def test_decode_mismatch_in_any_text_raises(codec, library, monkeypatch):
    original_to_text = sentence_pieces._to_text
    monkeypatch.setattr(
        sentence_pieces, "_to_text", lambda raw: original_to_text(raw).lower()
    )
    ids = pa.array([packed(library.encode(text)) for text in ("an end", "The End")])
    with pytest.raises(ValueError, match="decodes some ids differently"):
        codec.decode(ids, sentence_pieces.DEFAULT_CHECK_EVERY)


def test_edge_case_rows(spark, piece_model, library):
    rows = [*edge_case_rows(), (20, " " * 5000), (21, "a" * 50_000)]
    result_df = decode_pieces(
        encode_pieces(documents(spark, rows), piece_model), piece_model
    )
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, packed(ids), library.decode(ids)) for doc_id, ids in encoded]
    assert collect_sorted(result_df, "doc_id", "ids", "decoded") == sort_rows(expected)
    assert_extra_columns_preserved(result_df)


def test_null_ids_and_empty_input(spark, piece_model):
    assert collect_sorted(
        decode_pieces(make_df(spark, [(None,)], "ids binary"), piece_model)
    ) == [(None, "")]
    assert collect_sorted(encode_pieces(documents(spark, []), piece_model)) == []


def test_round_trip_job(spark, small_data_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(small_data_dir):
        ids = library.encode(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(
        sentence_piece_round_trip(spark, small_data_dir)
    ) == sort_rows(expected)


@settings(max_examples=200, deadline=None)
@given(
    st.text() | st.text(" ▁\n.=a-the<s>é文😀", max_size=80),
    st.lists(st.integers(0, 300) | st.integers(0, 31_999)),
)
def test_chunked_encode_and_decode_match_sentencepiece(codec, library, text, ids):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "_STRETCH", 3)
        assert codec.encode(pa.array([text]), 1).to_pylist() == [
            packed(library.encode(text))
        ]
        assert codec.decode(pa.array([packed(ids)]), 1).to_pylist() == [
            library.decode(ids) or ""
        ]


def test_invalid_split_at_end_of_long_text_raises(piece_model):
    faulty_codec = PieceCodec(Path(piece_model).read_bytes())
    faulty_codec._may_cut[ord("t"), ord("h")] = True
    with pytest.raises(ValueError, match="encodes a text differently"):
        faulty_codec.encode(
            pa.array(["an end " * 100_000 + "the end"]),
            sentence_pieces.DEFAULT_CHECK_EVERY,
        )
