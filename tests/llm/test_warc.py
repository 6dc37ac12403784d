"""Tests for WARC reading and writing, using synthetic pages and some deliberately corrupted archives."""

import io
import random
import struct
from itertools import pairwise

import pytest
import zstandard
from pyspark.errors import PythonException

from tallyflow.llm.kernels.warc_format import (
    format_archive,
    format_record,
    find_split_offsets,
    read_archive,
    sha1_label,
)
from tallyflow.llm.warc import read_warc, write_warc
from tests.llm.corpora import sort_rows, random_text
from tests.support.rows import make_df, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
    "WARC-Target-URI": "https://example.com/",
}
VALID_RECORD = format_record(HEADERS, b"hello")


def read(archive: bytes, max_record_bytes: int = 2**20) -> list:
    return list(read_archive(io.BytesIO(archive), max_record_bytes))


def outcome(record) -> tuple:
    """Return a record's fields without the decoder's error detail, which depends on previously decoded data."""
    return (
        record.offset,
        record.headers,
        record.payload,
        (record.error or "").partition(":")[0],
    )


def listed(records_df) -> list[tuple]:
    id_exprs = (
        f"bigint(headers['{name}'])" for name in ("page-id", "refers-to-page-id")
    )
    return collect_sorted(
        records_df.selectExpr(*id_exprs, "record_type", "string(payload)")
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_frames_compressed_with_embedded_dictionary(pack):
    blocks = [random_text(seed, 100).encode() for seed in range(100)]
    records = [format_record(HEADERS, block) for block in blocks]
    dictionary = zstandard.train_dictionary(4096, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = b"".join(map(compressor.compress, records))
    dict_data = pack(dictionary.as_bytes())
    assert [
        record.payload
        for record in read(
            struct.pack("<II", 0x184D2A5D, len(dict_data)) + dict_data + frames
        )
    ] == blocks
    assert all(record.error for record in read(frames))


def test_parses_folded_repeated_and_mixed_case_headers():
    record = VALID_RECORD.replace(
        b"WARC-Type: resource",
        b"warc-TYPE:resource\r\nNote: one\r\n\ttwo\r\nNote: three",
    )
    (parsed,) = read(zstandard.compress(record))
    assert (parsed.headers["warc-type"], parsed.headers["note"]) == (
        "resource",
        "one two, three",
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (VALID_RECORD.replace(b"resource", b"revisit"), "warc-profile is missing"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 6"), "5 bytes, not 6"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: five"), "not five"),
        (VALID_RECORD[:-2], "blank line"),
        (VALID_RECORD + VALID_RECORD, "bytes, not 5"),
        (
            format_record(
                {**HEADERS, "WARC-Block-Digest": sha1_label(b"other")}, b"hello"
            ),
            "block does not",
        ),
        (
            format_record(
                {**HEADERS, "WARC-Payload-Digest": sha1_label(b"other")}, b"hello"
            ),
            "payload does not",
        ),
        (format_record(HEADERS, bytes(2**21)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(damaged, complaint):
    invalid, valid = read(
        zstandard.compress(damaged) + zstandard.compress(VALID_RECORD)
    )
    assert complaint in invalid.error and valid.payload == b"hello"


def test_handles_corrupt_frames():
    archive = format_archive([VALID_RECORD])
    assert [
        record.payload
        for record in read(archive[:-1] + bytes([archive[-1] ^ 1]) + archive)
    ] == [None, b"hello"]
    assert "ends inside a frame" in read(archive + archive[:-9])[1].error
    assert "no Zstandard frame" in read(b"plain text")[0].error
    assert read(b"") == []


@pytest.mark.parametrize("range_bytes", [0, 700])
def test_split_reads_return_same_records_and_errors_as_full_read(range_bytes):
    intact = format_archive(
        [format_record(HEADERS, random_text(seed, 40).encode()) for seed in range(30)]
    )
    # Random bytes are incompressible, so the frame in this payload appears verbatim in the outer archive.
    nested = zstandard.compress(
        format_record(
            HEADERS, random.Random(1).randbytes(9000) + format_archive([VALID_RECORD])
        )
    )
    corrupted = [
        intact[:i] + bytes([intact[i] ^ 0xFF]) + intact[i + 1 :]
        for i in range(0, len(intact), 97)
    ]
    assert len(find_split_offsets(io.BytesIO(intact), 2**20, range_bytes)) > 1
    for archive in (intact, intact[:-9], intact + intact, nested * 3, *corrupted):
        bounds = pairwise(
            [*find_split_offsets(io.BytesIO(archive), 2**20, range_bytes), len(archive)]
        )
        splits = [
            read_archive(io.BytesIO(archive), 2**20, start, end)
            for start, end in bounds
        ]
        assert [outcome(record) for split in splits for record in split] == list(
            map(outcome, read(archive))
        )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    archive = format_archive(
        [format_record(HEADERS, random_text(seed, 100).encode()) for seed in range(200)]
    )
    (tmp_path / "large.warc.zst").write_bytes(archive)
    records_df = read_warc(spark, str(tmp_path), stream_above_bytes=2000)
    actual = collect_sorted(
        records_df.selectExpr("offset", "payload", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == [
        (record.offset, record.payload) for record in read(archive)
    ]
    assert len({partition_id for *_, partition_id in actual}) > 1


def test_errors_fail_the_job_unless_keep_errors_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        format_archive([VALID_RECORD, VALID_RECORD])[:-9]
    )
    assert collect_sorted(
        read_warc(spark, str(tmp_path), keep_errors=True), "payload"
    ) == [(None,), (b"hello",)]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_multi_archive_round_trip_with_whole_file_and_streamed_reads(spark, tmp_path):
    pages = [(n, f"https://example.com/{n}", random_text(n, 200)) for n in range(400)]
    out_dir = tmp_path / "new crawl"
    write_warc(make_df(spark, pages, PAGE_SCHEMA), str(out_dir), archive_bytes=100_000)
    archives = list(out_dir.glob("*.warc.zst"))
    assert len(archives) > 4 and any(
        path.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for path in archives
    )
    expected = [(page_id, None, "response", html) for page_id, _, html in pages]
    assert listed(read_warc(spark, str(out_dir))) == expected
    assert listed(read_warc(spark, str(out_dir), stream_above_bytes=0)) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, min_revisit_bytes
):
    tricky_html = "\r\n\r\nWARC/1.1\r\né\x00"
    long_html = random_text(1, 200_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nX: é y", tricky_html),
        (3, "b", tricky_html),
        (None, "c", tricky_html),
    ]
    pages += [
        (4, "d", long_html),
        (None, "e", "no id"),
        *((100 + n, "f", "copy") for n in range(200)),
    ]
    pages_df = make_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS original"
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes)
    records_df = read_warc(spark, str(tmp_path / "out"))

    responses = [
        (2, ""),
        (3, tricky_html),
        (3, tricky_html),
        (4, long_html),
        (None, "no id"),
        (299, "copy"),
    ]
    revisits = [(None, 3), *((100 + n, 299) for n in range(199))]
    expected = [
        (1, None, "response", "") if min_revisit_bytes else (1, 2, "revisit", "")
    ]
    expected += [(page_id, None, "response", html) for page_id, html in responses]
    assert listed(records_df) == sort_rows(
        expected + [(*ids, "revisit", "") for ids in revisits]
    )
    assert set(
        collect_sorted(records_df.dropna(subset="refers_to"), "refers_to")
    ) <= set(collect_sorted(records_df, "record_id"))


def test_empty_input_round_trip(spark, tmp_path):
    write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert listed(read_warc(spark, str(tmp_path / "out"))) == []
