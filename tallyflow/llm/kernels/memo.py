"""Word-level cache that avoids re-tokenising repeated words."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tallyflow.llm.kernels.ragged import flatten_bytes

TOKEN = np.dtype("<u4")

_MAX_CACHED_WORD_LENGTH = 32


class WordCache:
    """Caches the token ids of the first `capacity` short words seen, which typically include the frequent ones.

    `encode` maps a list of words to their token ids, serialised per word as the bytes of a `TOKEN` array.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 600_000
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets."""
        dict_array = words.dictionary_encode()
        distinct_words = (
            dict_array.dictionary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        token_ids = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode([distinct_words[index].decode() for index in cache_misses]),
        ):
            token_ids[index] = ids
            if (
                len(self._known) < self._capacity
                and len(distinct_words[index]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[distinct_words[index]] = ids
        data, offsets = flatten_bytes(
            pa.array(token_ids, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(TOKEN), offsets // TOKEN.itemsize
