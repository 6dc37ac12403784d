"""Encode and decode text using a SentencePiece BPE model with byte fallback.

Adjacent symbol pairs are merged in score order. Two characters that are never adjacent in any piece cannot be
merged, so texts are first split at these safe boundaries and each distinct segment is encoded only once.
The sentencepiece library loads the model, normalises the texts and validates every Arrow batch, covering both the
merged segments and the full texts. Any mismatch fails the job. No shuffle is required.

Very long texts are encoded, decoded and validated in chunks split at safe boundaries, using about ten times their
size in memory. Only a run with no safe boundary, such as one repeated letter, uses more: about 70 bytes per character.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from tallyflow.llm.batches import (
    map_arrays,
    map_batches,
    map_texts,
    text_or_empty,
    text_slices,
)
from tallyflow.llm.kernels.memo import TOKEN, WordCache
from tallyflow.llm.kernels.merges import MergeTable, merge_symbols
from tallyflow.llm.kernels.ragged import flatten_bytes, to_binary
from tallyflow.llm.workers import get_stage_cached

DEFAULT_CHECK_EVERY = 1

# Approximate chunk size, in bytes or token ids, used when a slice contains a single text.
_STRETCH = 256 * 1024
# Maximum segment length, in characters, for batched merging.
_SHORT_SEGMENT = 64

_SPACE_SYMBOL = "\u2581"
_REPLACEMENT = "\ufffd"
# Sentinel for control ids, which decode to nothing but end a run of byte pieces. It is never valid in UTF-8.
_CONTROL_BYTE = b"\xff"
# Delimits segments so that sentencepiece can validate them in one call. No vocabulary contains this noncharacter.
_DIVIDER = "\uffff"
_UNDECODABLE = re.compile("[\udc80-\udcff]")
_MISMATCH = (
    "The library encodes a text differently; is the model a plain merge-type one?"
)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    check_every: int = DEFAULT_CHECK_EVERY,
    text: str = "text",
) -> DataFrame:
    """Add an `ids` column with each text's token ids, including BOS and EOS, as little-endian 32-bit integers.

    Every `check_every`th text in a batch, starting with the first, is also validated in full; the default validates
    all texts. Null text is treated as empty and produces only BOS and EOS. Rows are encoded independently, including
    duplicates. Other columns pass through, but an existing `ids` column is overwritten. An unsupported model type
    raises `ValueError` immediately. Empty input returns no rows.
    """
    model = _broadcast_model(docs, model_path)
    ids = map_texts(
        lambda texts: _get_codec(model.value).encode(texts, check_every), "binary", text
    )
    return docs.withColumn("ids", ids)


def decode_pieces(
    rows: DataFrame,
    model_path: str,
    check_every: int = DEFAULT_CHECK_EVERY,
    ids: str = "ids",
) -> DataFrame:
    """Add or overwrite `decoded` with the text of `ids`, validated as in encoding. Null ids decode to empty text."""
    model = _broadcast_model(rows, model_path)

    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _get_codec(model.value).decode(packed_ids[chunk], check_every)
                for chunk in text_slices(packed_ids)
            ]
        )

    return rows.withColumn(
        "decoded", map_arrays(decode, "string", coalesce(ids, lit(b"")))
    )


def round_trip(
    docs: DataFrame,
    model_path: str,
    check_every: int = DEFAULT_CHECK_EVERY,
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `ids` and `decoded` text, encoding and decoding in one Python worker instead of two.

    Null text is treated as empty. Null and duplicate ids are kept; other columns are not. Empty input returns no rows.
    """
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(batch: pa.RecordBatch) -> Iterator[list]:
        codec = _get_codec(model.value)
        for rows in text_slices(batch["text"]):
            ids = codec.encode(batch["text"][rows], check_every)
            yield [batch["doc_id"][rows], ids, codec.decode(ids, check_every)]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(text).alias("text"))
    return map_batches(
        texts, encode_and_decode, "doc_id long, ids binary, decoded string"
    )


def _broadcast_model(rows: DataFrame, model_path: str) -> Broadcast:
    """Validate and broadcast the model. Its size is independent of the data, and only the driver needs the file."""
    model = Path(model_path).read_bytes()
    _require_bpe_model(model)
    return rows.sparkSession.sparkContext.broadcast(model)


@lru_cache(maxsize=4)
def _require_bpe_model(model: bytes) -> None:
    """Reject non-BPE models and user-defined symbols by validating the vocabulary's encoding against sentencepiece."""
    codec = PieceCodec(model)
    codec.encode(pa.array(codec.pieces, pa.string()), check_every=1)


def _get_codec(model: bytes) -> "PieceCodec":
    return get_stage_cached(PieceCodec, model)


class PieceCodec:
    """Encodes and decodes batches. Pieces are stored with a plain space in place of the space symbol."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self.pieces = [
            piece.replace(_SPACE_SYMBOL, " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        self._costs = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        first_surfaces = []
        ranks = np.unique(
            np.negative(processor.get_score(list(range(len(processor))))),
            return_inverse=True,
        )[1].tolist()
        for token_id, piece in enumerate(self.pieces):
            surface = first_surface = processor.decode([token_id]).encode()
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = TOKEN.type(token_id).tobytes()
                surface = first_surface = bytes.fromhex(piece[3:-1]).replace(
                    _CONTROL_BYTE, _REPLACEMENT.encode()
                )
            elif processor.is_control(token_id):
                surface = first_surface = _CONTROL_BYTE
            elif not processor.is_unknown(token_id):
                self._costs[piece], self._ids[piece] = (
                    ranks[token_id],
                    TOKEN.type(token_id).tobytes(),
                )
                surface = piece.encode()
            surfaces.append(surface)
            first_surfaces.append(first_surface)
        if len(self._byte_ids) != 256:
            raise ValueError("The SentencePiece model must have byte fallback")

        self._surfaces = pa.array(surfaces + first_surfaces, pa.large_binary())
        self._is_control = np.array([surface == _CONTROL_BYTE for surface in surfaces])
        self._starts_character = ~(
            self._is_control | [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._may_cut[left, right] = False
        self._merges, self._memo = MergeTable(self._costs), WordCache(
            self._encode_segments
        )

    def encode(self, texts: pa.Array, check_every: int) -> pa.Array:
        """Encode each text as packed token ids."""
        processor, texts = self._library, texts.to_pylist()
        normalised = (
            processor.normalize(text).replace(_SPACE_SYMBOL, " ") for text in texts
        )
        data, text_offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        if len(texts) == 1 and len(data) > _STRETCH:
            ids = np.concatenate(
                [
                    [processor.bos_id()],
                    *self._encode_stretches(data),
                    [processor.eos_id()],
                ]
            ).astype(TOKEN)
            return to_binary(ids, np.array([0, len(ids)]))

        ids, offsets = self._encode_normalised(data, text_offsets)
        ids = np.insert(
            ids,
            offsets.repeat(2)[1:-1],
            [processor.bos_id(), processor.eos_id()] * len(texts),
        )
        offsets += 2 * np.arange(len(offsets))
        for row in range(0, len(texts), check_every):
            if ids[offsets[row] : offsets[row + 1]].tolist() != processor.encode(
                texts[row], add_bos=True, add_eos=True
            ):
                raise ValueError(_MISMATCH)
        return to_binary(ids, offsets)

    def decode(self, packed_ids: pa.Array, check_every: int) -> pa.Array:
        """Decode each row of packed token ids to text."""
        ids = flatten_bytes(packed_ids)[0].view(TOKEN)
        if len(packed_ids) > 1 or len(ids) <= _STRETCH:
            return pa.array(self._decode_rows(packed_ids, check_every), pa.string())
        # Prefix each later chunk with a dummy character so that it is not decoded as the start of a text.
        first_chunk, *remaining_chunks = np.split(
            ids, np.flatnonzero(self._starts_character[ids])[_STRETCH::_STRETCH]
        )
        rows = chain(
            [first_chunk.tobytes()],
            (self._spell("x") + chunk.tobytes() for chunk in remaining_chunks),
        )
        texts = (
            self._decode_rows(pa.array([row]), 1)[0][bool(chunk_idx) :]
            for chunk_idx, row in enumerate(rows)
        )
        return pa.array([b"".join(map(str.encode, texts))], pa.string())

    def _encode_normalised(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = self._safe_places(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, segment_offsets = self._memo.ids(to_binary(data, boundaries))
        return ids, segment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_stretches(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Encode and validate a long text in chunks, each extended from `_STRETCH` bytes to the next safe boundary."""
        while len(data):
            end = _STRETCH
            while (
                end < len(data)
                and not (
                    is_boundary := self._safe_places(data[end - 1 : end + _STRETCH])[
                        1:-1
                    ]
                )[0]
            ):
                end += int(is_boundary.argmax()) or len(is_boundary)
            chunk, data = data[:end], data[end:]
            ids, _ = self._encode_normalised(chunk, np.array([0, len(chunk)]))
            self._check([chunk.tobytes().decode()], [ids.tobytes()])
            yield ids

    def _safe_places(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries that no piece can span. The first and last entries are false."""
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_safe

    def _decode_rows(self, packed_ids: pa.Array, check_every: int) -> list[str]:
        data, byte_offsets = flatten_bytes(packed_ids)
        ids = data.view(TOKEN)
        offsets = byte_offsets // TOKEN.itemsize
        # Strip the leading space that encoding added to the first piece of each text.
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_piece_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        surface_idx = ids.copy()
        surface_idx[first_piece_idx[first_piece_idx < offsets[1:]]] += len(self.pieces)

        surfaces, surface_offsets = flatten_bytes(self._surfaces.take(surface_idx))
        texts = [
            _to_text(raw)
            for raw in to_binary(surfaces, surface_offsets[offsets]).to_pylist()
        ]
        for row in range(0, len(texts), check_every):
            if texts[row] != (
                self._library.decode(ids[offsets[row] : offsets[row + 1]].tolist())
                or ""
            ):
                raise ValueError("The library decodes some ids differently")
        return texts

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        short_ids = iter(
            self._encode_short(
                [segment for segment in segments if len(segment) <= _SHORT_SEGMENT]
            )
        )
        encoded = [
            (
                next(short_ids)
                if len(segment) <= _SHORT_SEGMENT
                else self._encode_long(segment)
            )
            for segment in segments
        ]
        self._check(segments, encoded)
        return encoded

    def _check(self, segments: list[str], encoded: list[bytes]) -> None:
        """Validate `encoded` against sentencepiece's encoding of each normalised segment in isolation."""
        expected = np.array(
            self._library.encode(_DIVIDER.join(["", *segments, ""])), TOKEN
        ).tobytes()
        if not expected.endswith(self._spell(_DIVIDER).join([b"", *encoded, b""])):
            raise ValueError(_MISMATCH)

    def _encode_short(self, segments: list[str]) -> list[bytes]:
        symbols, offsets = self._merges.merge(segments)
        dict_encoded = pa.array(symbols).dictionary_encode()
        distinct_ids = self._packed(
            map(self._merges.text_of, dict_encoded.dictionary.to_numpy().tolist())
        )
        data, symbol_offsets = flatten_bytes(
            pa.array(distinct_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return (
            to_binary(data, symbol_offsets[offsets])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_long(self, segment: str) -> bytes:
        return b"".join(self._packed(merge_symbols(segment, self._costs)))

    def _packed(self, pieces: Iterable[str]) -> list[bytes]:
        lookup_id = self._ids.get
        return [lookup_id(piece) or self._spell(piece) for piece in pieces]

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _to_text(raw: bytes) -> str:
    """Decode UTF-8, dropping control sentinels and emitting one replacement character per invalid byte."""
    runs = (run.decode(errors="surrogateescape") for run in raw.split(_CONTROL_BYTE))
    return _UNDECODABLE.sub(_REPLACEMENT, "".join(runs))
