"""The ids that the `tokenizers` library gives a batch of texts, with as few calls into it as its rules allow."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyflow.llm.kernels.memo import WordCache
from tallyflow.llm.kernels.ragged import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    split_words,
    to_binary,
)

_TRAILING_PUNCTUATION = ".,;:!?"
# Latin and Cyrillic letters, each of which is still one letter once it is composed and in lower case. Some others
# become a letter and a mark, which would join the stops after it.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

# How a tokenizer declares that it lowers the case, drops white space and keeps letters apart from punctuation.
_LOWERCASE_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class BatchTokenizer:
    """Tokenises each distinct word once if the declared rules make that exact. Any other tokenizer gets whole texts."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        self._memo = WordCache(self._encode)
        self._split = (
            _split_case_folded_words
            if _supports_per_word_encoding(json.loads(definition))
            else _whole_texts
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without special tokens, and the offsets of each text's ids."""
        words, text_offsets = self._split(texts)
        ids, word_offsets = self._memo.ids(words)
        return ids, word_offsets[text_offsets]

    def _encode(self, words: list[str]) -> np.ndarray:
        encodings = self._library.encode_batch_fast(words, add_special_tokens=False)
        ids, offsets = flatten_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
        return to_binary(ids.to_numpy(), offsets).to_numpy(zero_copy_only=False)


def _supports_per_word_encoding(declared: dict) -> bool:
    """Added tokens are looked for before all else, so none may hold white space or be part of a plain word."""
    return (
        all(
            declared.get(step) == rules
            for step, rules in _LOWERCASE_WORD_CONFIG.items()
        )
        and not declared["model"].get("dropout")
        and all(
            re.fullmatch("<[!-~]+>", token["content"])
            for token in declared.get("added_tokens", ())
        )
    )


def _whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts, np.arange(len(texts) + 1)


def _split_case_folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but a plain word has A-Z in lower case, and the stops after it are another word."""
    words, text_offsets = split_words(texts)
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD)
    data, starts = flatten_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
    stem_ends = starts[:-1] + pc.binary_length(stems).to_numpy()
    has_stops = is_plain.to_numpy(zero_copy_only=False) & (stem_ends < starts[1:])
    cuts = np.insert(starts, np.flatnonzero(has_stops) + 1, stem_ends[has_stops])
    return (
        to_binary(data, cuts),
        text_offsets + lengths_to_offsets(has_stops)[text_offsets],
    )
