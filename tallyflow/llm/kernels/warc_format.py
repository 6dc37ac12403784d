"""Read and write WARC records (ISO 28500) in Zstandard frames (RFC 8878), one record per frame."""

import base64
import hashlib
import math
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, skippable frames, and the skippable frame that holds the dictionary.
_DATA_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS[0], 0)

_CHECKSUM_FLAG = 0b100
_RUN_LENGTH_BLOCK = 1
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
# Headers required on every record, and additional headers required by specific record types.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DICTIONARY_BYTES = 32 * 1024
_DICTIONARY_SAMPLES, _SAMPLE_BYTES = 256, 4096


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A record parsed from the frame at `offset`, with lowercased header names.

    If `error` is set, the headers and payload are not populated.
    """

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is None and adding Content-Length."""
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    return (
        b"\r\n".join([_VERSIONS[-1], *lines, b"Content-Length: %d" % len(block)])
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def format_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into its own frame, prepending a dictionary if there are enough records to train one."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: len(records) // _DICTIONARY_SAMPLES + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_archive(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[Record]:
    """Stream records one at a time, from the frame at `start` to the last frame that starts before `end`.

    A malformed record is yielded with its error, and reading continues. If frame boundaries can no longer be
    determined or the dictionary is unusable, a final error record is yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < end and (frame := _next_frame(stream, offset, max_record_bytes)):
            if _parse_magic(frame) == _DICTIONARY_MAGIC:
                decompressor = _build_dictionary_decompressor(
                    frame[len(EMPTY_SKIPPABLE_FRAME) :], max_record_bytes
                )
            elif _parse_magic(frame) == _DATA_MAGIC and offset >= start:
                yield _decode_frame(offset, frame, decompressor, max_record_bytes)
            offset = stream.seek(start) if offset < start else offset + len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        if offset >= start:
            yield Record(offset, error=f"{error}; the rest of the file is unreadable")


def find_split_offsets(
    stream: BinaryIO, max_record_bytes: int, split_bytes: int
) -> list[int]:
    """Return frame-aligned split offsets, starting at 0 and just over `split_bytes` apart, without decompressing.

    Data that cannot be parsed into frames falls in the last split, whose reader reports the error.
    """
    starts, offset = [0], 0
    with suppress(WarcError, zstandard.ZstdError):
        while frame := _next_frame(stream, offset, max_record_bytes):
            if offset - starts[-1] > split_bytes:
                starts.append(offset)
            offset += len(frame)
    return starts


def _require(condition: object, message: str) -> None:
    if not condition:
        raise WarcError(message)


def _read(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    _require(len(content) == size, "the file ends inside a frame")
    return content


def _parse_magic(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _next_frame(stream: BinaryIO, offset: int, max_bytes: int) -> bytes:
    """Read the next frame, or return empty bytes at EOF. The stream must already be positioned at `offset`."""
    if not (magic := stream.read(4)):
        return b""
    if _parse_magic(magic) == _DATA_MAGIC:
        return _read_data_frame(stream, magic, max_bytes)
    _require(_parse_magic(magic) in _SKIPPABLE_MAGICS, "no Zstandard frame starts here")
    _require(
        _parse_magic(magic) != _DICTIONARY_MAGIC or offset == 0,
        "the dictionary frame is not the first",
    )
    size = int.from_bytes(size_field := _read(stream, 4), "little")
    _require(size <= max_bytes, "a skippable frame is too large")
    return magic + size_field + _read(stream, size)


def _read_data_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read a data frame by following its block headers, so that it can be skipped if decoding fails."""
    frame = bytearray(magic + _read(stream, 1))
    frame += _read(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last = False
    while not is_last:
        header = _read(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 0b11
        block_size = bits >> 3
        frame += header + _read(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        _require(len(frame) <= 2 * max_bytes, "a frame is too large")
    return bytes(frame + _read(stream, 4 if frame[4] & _CHECKSUM_FLAG else 0))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    _require(
        zstandard.frame_content_size(frame) <= max_bytes,
        f"the record has more than {max_bytes} bytes",
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if _parse_magic(content) == _DATA_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Record:
    try:
        return _parse_record(offset, _decompress(frame, decompressor, max_bytes))
    except (WarcError, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _parse_record(offset: int, content: bytes) -> Record:
    head, _, body = content.partition(_BLANK_LINE)
    version, _, lines = head.partition(b"\r\n")
    _require(version in _VERSIONS, "the record has no known version line")
    headers = _parse_headers(lines, is_strict=True)
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        _require(headers.get(name), f"the header {name} is missing")
    block = body[: -len(_BLANK_LINE)]
    length = headers["content-length"]
    _require(body.endswith(_BLANK_LINE), "the record does not end in a blank line")
    _require(
        (length.lstrip("0") or "0") == str(len(block)),
        f"the block has {len(block)} bytes, not {length[:20]}",
    )
    _check_digest(headers.get("warc-block-digest"), block, "block")

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head.partition(b"\r\n")[2], is_strict=False)
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return Record(offset, headers, http_headers, payload)


def _parse_headers(lines: bytes, is_strict: bool) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining the values of repeated headers with commas."""
    headers = {}
    for line in (
        lines.decode(errors="replace")
        .replace("\r\n\t", " ")
        .replace("\r\n ", " ")
        .split("\r\n")
    ):
        name, colon, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        if name and colon:
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif is_strict:
            raise WarcError("a header line has no name")
    return headers


def _check_digest(digest_header: str | None, content: bytes, part_name: str) -> None:
    """Verify a Base32 or hex digest. Verification is skipped for unknown algorithms."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        _require(
            expected.rstrip("=") in encoded_digests,
            f"the {part_name} does not have its stated digest",
        )
