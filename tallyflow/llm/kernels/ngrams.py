"""Word encoding, n-gram extraction and Katz discounting of n-gram counts."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.kernels.hashing import hash64
from tallyflow.llm.kernels.ragged import lengths_to_offsets, split_words

# End-of-text token. Also pads an n-gram's history before the first word of a text.
BOUNDARY = 0

_HASH_MARK = 1 << 62


class Codebook:
    """Encodes each word as its 1-based rank if it is in `frequent`, and as its 62-bit hash otherwise.

    Rank codes only save space. Every word has a code regardless of the codebook's contents.
    """

    def __init__(self, frequent: Sequence[int] = ()):
        self.frequent = np.asarray(frequent, np.int64)

    def shorten(self, codes: np.ndarray) -> np.ndarray:
        """Replace the hash codes of frequent words with their ranks."""
        ranks = self._index.get_indexer(codes) + 1
        return np.where(ranks > 0, ranks, codes)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)


class TokenBlock(NamedTuple):
    """Dictionary-encoded tokens: `words` holds the distinct codes, boundary first, and `places` indexes into it."""

    words: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenBlock":
        """Encode each text as the hash codes of its ASCII-lowercased words, followed by a boundary token."""
        words, offsets = split_words(pc.ascii_lower(texts))
        dict_array = words.dictionary_encode()
        hashes = (hash64(dict_array.dictionary) >> np.uint64(2)).view(
            np.int64
        ) | _HASH_MARK
        return cls(
            np.append(BOUNDARY, hashes),
            np.insert(dict_array.indices.to_numpy() + 1, offsets[1:], BOUNDARY),
        )

    @classmethod
    def joined(cls, blocks: Sequence["TokenBlock"]) -> "TokenBlock":
        """Concatenate blocks, sorting the merged dictionary by descending frequency so most indices are small."""
        word_ids, words = pd.factorize(
            np.concatenate([block.words for block in blocks])
        )
        counts = np.bincount(
            word_ids, np.concatenate([np.bincount(block.places) for block in blocks])
        )
        order = np.append(BOUNDARY, 1 + np.argsort(-counts[1:], kind="stable"))
        ranks = np.argsort(order)[word_ids]
        starts = lengths_to_offsets(np.array([len(block.words) for block in blocks]))
        return cls(
            words[order],
            np.concatenate(
                [
                    ranks[start:].take(block.places)
                    for start, block in zip(starts, blocks)
                ]
            ),
        )

    @property
    def tokens(self) -> np.ndarray:
        return self.words.take(self.places)


def build_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return the n-gram ending at each token, padded with `BOUNDARY` so that none spans two texts."""
    ngrams = np.full((len(tokens), n), BOUNDARY, np.int64)
    ngrams[:, -1] = tokens
    for position in range(n - 2, -1, -1):
        ngrams[1:, position] = np.where(
            tokens[:-1] == BOUNDARY, BOUNDARY, ngrams[:-1, position + 1]
        )
    return ngrams


def good_turing_discounts(
    count_of_counts: Mapping[int, int], cutoff: int
) -> list[float]:
    """Return the discount to subtract from each count from 0 to `cutoff + 1`, given the number of n-grams per count.

    Counts above the cutoff are not discounted. The other discounts are proportional to the Good-Turing discounts,
    and the total discounted mass equals the number of singleton n-grams (Katz, 1987). If sparse data would make
    a discount negative or remove the whole count, that count is not discounted either.
    """
    num_ngrams = [count_of_counts.get(count, 0) for count in range(cutoff + 2)]
    discounts = [0.0] * len(num_ngrams)
    normaliser = num_ngrams[1] - (cutoff + 1) * num_ngrams[cutoff + 1]
    for count in range(1, cutoff + 1):
        numerator = num_ngrams[1] * (
            count * num_ngrams[count] - (count + 1) * num_ngrams[count + 1]
        )
        denominator = num_ngrams[count] * normaliser
        if 0 < numerator < count * denominator:
            discounts[count] = numerator / denominator
    return discounts


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Subtract the discounts computed by `good_turing_discounts` from `counts`."""
    return counts - np.take(discounts, counts, mode="clip")
