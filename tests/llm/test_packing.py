import os
import unicodedata
import zlib
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm import packing
from tallyflow.llm.kernels import cutting_stock
from tallyflow.llm.kernels.cutting_stock import plan_patterns, solve_relaxation
from tallyflow.llm.kernels.tokens import BatchTokenizer
from tallyflow.llm.queries import build_packing_layout, packing_layout
from tests.llm.corpora import documents, sort_rows, edge_case_rows, read_stored_rows
from tests.support.rows import make_df, collect_sorted


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return sort_rows(pieces)


def sequence_lengths(packed_df) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and piece offsets are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def test_textbook_cutting_stock_problem_reaches_known_optimum():
    # Rolls of 100 inches, from chapter 13 of Chvátal's "Linear Programming".
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(
        452.25, abs=0.05
    )
    assert sum(count for _, count in plan_patterns(sizes, demand, 100)) == 453


def test_relaxation_closes_optimality_gap_despite_slow_convergence():
    sizes = np.arange(1, 201)
    demand = (10**5 * np.exp(-(((sizes - 58) / 16) ** 2))).astype(int) + 1
    assert solve_relaxation(sizes, demand, 200)[1].sum() == pytest.approx(
        sizes @ demand / 200, rel=2e-5
    )


def test_long_tailed_lengths_need_few_pricing_iterations(monkeypatch):
    sizes = np.arange(1, 513)
    pricing_spy = Mock(wraps=cutting_stock.best_patterns)
    demand = (10**7 * np.exp(-((np.log(sizes) - 4.8) ** 2) / 0.8) / sizes).astype(
        int
    ) + 1
    monkeypatch.setattr(cutting_stock, "best_patterns", pricing_spy)
    patterns, bin_counts = solve_relaxation(sizes, demand, 512)
    assert (
        bin_counts @ patterns == pytest.approx(demand, abs=1e-4)
        and (patterns @ sizes <= 512).all()
    )
    # Every plan leaves some capacity unused, because there are too few small items to pair with the largest ones.
    assert bin_counts.sum() == pytest.approx(sizes @ demand / 512, rel=1e-4)
    assert pricing_spy.call_count < 10


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1))
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = plan_patterns(sizes, demand, 40)
    assert all(pattern @ sizes <= 40 for pattern, _ in plan)
    assert sum(count * pattern for pattern, count in plan).tolist() == demand.tolist()
    assert sum(count for _, count in plan) <= solve_relaxation(sizes, demand, 40)[
        1
    ].sum() + len(sizes)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rows = [*edge_case_rows(), (20, "It's <|endoftext|>ΟΔΟΣ \u0301x\x1c\x85 3.14")]
    assert collect_sorted(
        packing.split_into_pieces(documents(spark, rows), path, 2, 1000)
    ) == reference_pieces(rows, path, 1000)


def test_sequences_contain_every_piece_at_its_offset(spark, word_vocabulary):
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(
            documents(spark, edge_case_rows()), word_vocabulary, 2, 100
        ),
        100,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, 100).collect()
    }
    assert [
        sequences[sequence_id].tokens for sequence_id in sorted(sequences)
    ] == sequence_lengths(packed_df)
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.ids
        )
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 100 - row.tokens
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [7] * padding


@pytest.mark.usefixtures("as_if_large")
def test_skewed_length_is_ranked_in_buckets(spark):
    pieces_df = spark.range(90_000).selectExpr(
        "id DIV 2 AS bucket", "if(id < 60000, 3, 4) AS length", "'old' AS offset"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=10)
    assert packed_df.columns == ["bucket", "length", "sequence_id", "offset"]
    assert sequence_lengths(packed_df) == [10] * 30_000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(make_df(spark, [(length,)], "length long"), capacity=10)


def test_empty_input(spark, word_vocabulary):
    assert (
        collect_sorted(
            packing.pack_pieces(
                packing.split_into_pieces(documents(spark, []), word_vocabulary, 2)
            )
        )
        == []
    )


def test_layout_covers_all_pieces_with_little_padding(spark, data_dir, word_vocabulary):
    layout_df = packing_layout(spark, data_dir)
    pieces = reference_pieces(read_stored_rows(data_dir), word_vocabulary, 4096)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert (
        collect_sorted(
            layout_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
    lengths = sequence_lengths(layout_df)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.985 * 4096


@pytest.fixture(scope="module")
def assert_same_ids(word_vocabulary):
    batch_tokenizer = BatchTokenizer(Path(word_vocabulary).read_text())
    reference = Tokenizer.from_file(word_vocabulary)

    def assert_ids_match(texts):
        ids, offsets = batch_tokenizer.ids(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    return assert_ids_match


def test_token_ids_match_reference_for_every_character_before_punctuation(
    assert_same_ids,
):
    chars = (
        chr(codepoint)
        for codepoint in range(0x110000)
        if unicodedata.category(chr(codepoint)) not in ("Cn", "Co", "Cs")
    )
    assert_same_ids(
        [
            " ".join(f"J{char}{punctuation}" for punctuation in ".,;:!?")
            for char in chars
        ]
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [*"AJsİßÿΣЯ.,'! \n\xa0\u030c\u09df", "<|endoftext|>", "<|ENDOFTEXT|>"]
        )
    )
)
def test_token_ids_match_reference_for_arbitrary_text(assert_same_ids, fragments):
    assert_same_ids(["".join(fragments)])


def test_matches_multi_word_added_token(word_vocabulary):
    reference = Tokenizer.from_file(word_vocabulary)
    reference.add_special_tokens(["New York."])
    ids, _ = BatchTokenizer(reference.to_str()).ids(
        pa.array(["in New York. new york."])
    )
    assert (
        ids.tolist()
        == reference.encode("in New York. new york.", add_special_tokens=False).ids
    )


def test_layout_preserves_token_ids_when_normalization_adds_combining_marks(
    spark, word_vocabulary
):
    rows = [(1, "GENEL BİLGİ: yok"), (2, "\u09b9\u09df,")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, word_vocabulary, 4096)
    ]
    assert (
        collect_sorted(
            build_packing_layout(documents(spark, rows)),
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids_crc32",
        )
        == expected
    )
