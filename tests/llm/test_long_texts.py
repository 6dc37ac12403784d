"""Tests for texts that exceed the batch slice size, with the relevant content at the very end."""

import base64
import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from tallyflow.llm import (
    fingerprints,
    lines,
    packing,
    queries,
    repeats,
    secret_scan,
    sentence_pieces,
    simhash,
)
from tallyflow.llm.batches import MAX_TEXT_SLICE_BYTES
from tallyflow.sources.datasets import table_path
from tests.llm.corpora import documents, random_text
from tests.llm.test_packing import reference_pieces
from tests.support.rows import arrow_table, collect_sorted

# The access key in this line is fake.
LAST_LINE = f"{random_text(2, 40)} AKIA{'X' * 16}"


@pytest.fixture(scope="module")
def body():
    text = random_text(1, 300_000)
    assert len(text.encode()) > MAX_TEXT_SLICE_BYTES
    return text


@pytest.fixture(scope="module")
def rows(body):
    return [(1, LAST_LINE), (2, f"{body}\n{LAST_LINE}"), (3, "short")]


@pytest.fixture
def docs(spark, rows):
    return documents(spark, rows).coalesce(1)


def test_drops_shared_lines(docs, body):
    assert collect_sorted(lines.drop_shared_lines(docs), "doc_id", "text") == [
        (1, LAST_LINE),
        (2, body),
        (3, "short"),
    ]


def test_drops_repeated_passages(docs, body):
    assert collect_sorted(repeats.drop_repeated_passages(docs), "doc_id", "text") == [
        (1, ""),
        (2, f"{body}\n"),
        (3, "short"),
    ]


def test_masks_secrets(docs, rows):
    expected = [
        (doc_id, text.replace(LAST_LINE[-20:], "[SECRET]")) for doc_id, text in rows
    ]
    assert collect_sorted(secret_scan.mask_secrets(docs), "doc_id", "text") == expected


def test_simhash_matches_reference(docs, rows):
    words = rows[1][1].encode().lower().split()
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
            for i in range(len(words) - 3)
        ],
        "u8",
    )
    expected = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    assert (
        dict(collect_sorted(simhash.cluster_by_simhash(docs), "doc_id", "fingerprint"))[
            2
        ]
        % 2**64
        == expected
    )


def test_fingerprints_ignore_word_order(spark, body):
    reordered_df = documents(spark, [(1, body), (2, " ".join(body.split(" ")[::-1]))])
    assert (
        fingerprints.with_fingerprints(reordered_df)
        .select("fingerprint")
        .distinct()
        .count()
        == 1
    )


def test_split_into_pieces_matches_reference(docs, rows, word_vocabulary):
    pieces_df = packing.split_into_pieces(docs, word_vocabulary, end_id=2)
    expected = reference_pieces(rows, word_vocabulary, packing.DEFAULT_CAPACITY)
    assert (
        collect_sorted(pieces_df, "doc_id", "start", "length", "doc_tokens", "ids")
        == expected
    )


def test_round_trip_matches_sentencepiece(docs, rows, piece_model):
    processor = SentencePieceProcessor(
        model_file=piece_model, add_bos=True, add_eos=True
    )
    expected = [
        (doc_id, np.array(processor.encode(text), "<u4").tobytes(), text)
        for doc_id, text in rows
    ]
    assert collect_sorted(sentence_pieces.round_trip(docs, piece_model)) == expected


def test_archive_pages_deduplicates_payloads(spark, tmp_path, body):
    pages = {1: body, 2: None, 3: body, 4: "", 5: f"{body}."}
    table = arrow_table(
        [(*page, None) for page in pages.items()],
        "page_id long, html string, url string",
    )
    pq.write_table(table, table_path(str(tmp_path), "pages"))
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    original_ids = {1: 3, 2: 4}
    assert collect_sorted(queries.archive_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, payload in payloads.items()
    ]
