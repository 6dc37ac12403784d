"""Extract bag-of-words features for a linear model from a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.kernels.pu_learning import Examples
from tallyflow.llm.kernels.ragged import (
    count_pairs,
    flatten_bytes,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    split_words,
    to_binary,
)

_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)), np.uint8
)
# Term frequency saturation: one occurrence per this many words gives a feature value of 0.5.
_HALF_SATURATION_WORDS = 25


class Terms:
    """Extracts terms from texts: lowercased words with a trailing space, plus prefixes to match inflected forms."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = flatten_bytes(texts)
        words, self._offsets = split_words(
            to_binary(_PUNCTUATION_TO_SPACE.take(data), byte_offsets).view(pa.string())
        )
        encoded = words.dictionary_encode()
        full_words = pc.binary_join_element_wise(
            pc.utf8_lower(encoded.dictionary), " ", ""
        )
        self._words = encoded.indices.to_numpy()
        self._kinds = [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]
        self._kinds[1:] = (
            pc.if_else(pc.equal(stems, full_words), None, stems)
            for stems in self._kinds[1:]
        )

    def document_counts(self, *masks: np.ndarray) -> list:
        """Return the vocabulary, followed by its document frequencies over all texts and for each of `masks`."""
        vocabulary = pa.concat_arrays(self._kinds).drop_null().unique()
        examples = self.examples(vocabulary)
        feature_subsets = [
            examples.features,
            *(examples.features[mask[examples.rows]] for mask in masks),
        ]
        return [
            vocabulary,
            *(
                np.bincount(features, minlength=len(vocabulary))
                for features in feature_subsets
            ),
        ]

    def examples(self, vocabulary: pa.Array) -> Examples:
        """Vectorise each text over `vocabulary`. Values saturate towards 1 as relative term frequency increases."""
        return self._examples(vocabulary, self._offsets)

    def passages(
        self, vocabulary: pa.Array, min_words: int
    ) -> tuple[Examples, np.ndarray]:
        """Return per-passage features and the index of each text's first passage.

        Texts are split evenly into passages of at least `min_words` words. A shorter text is a single passage.
        """
        lengths = np.diff(self._offsets)
        counts = np.maximum(lengths // min_words, 1)
        passage_offsets = lengths_to_offsets(counts)
        text_idx = element_row_indices(passage_offsets)
        passage_idx = concat_ranges(np.zeros_like(counts), counts)
        starts = (
            self._offsets[text_idx]
            + passage_idx * lengths[text_idx] // counts[text_idx]
        )
        return (
            self._examples(vocabulary, np.append(starts, self._offsets[-1])),
            passage_offsets[:-1],
        )

    def _examples(self, vocabulary: pa.Array, offsets: np.ndarray) -> Examples:
        term_ids = (
            pc.index_in(pa.concat_arrays(self._kinds), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        features = term_ids.reshape(len(self._kinds), -1).take(self._words, axis=1)
        in_vocabulary = features >= 0
        rows = np.broadcast_to(element_row_indices(offsets), features.shape)
        rows, features, counts = count_pairs(
            rows[in_vocabulary], features[in_vocabulary]
        )
        length_norms = np.diff(offsets) / _HALF_SATURATION_WORDS
        return Examples(
            rows, features, counts / (counts + length_norms[rows]), len(length_norms)
        )
