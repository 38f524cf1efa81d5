"""Cache token ids so that each distinct word is tokenized once per task, not per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbtime.llm import arrays

# Maps an array of distinct words to one list of token ids per word.
EncodeWords = Callable[[pa.Array], pa.Array]

_MAX_BYTES = 96 << 20
_SLOT_MASK = np.uint64((1 << 28) - 1)


class _ListBuffer:
    """Numeric lists stored contiguously in growable value and offset buffers."""

    def __init__(self, dtype: type) -> None:
        self._dtype = np.dtype(dtype)
        self._values = bytearray()
        self._offsets = bytearray(8)

    @property
    def nbytes(self) -> int:
        return len(self._values) + len(self._offsets)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (
            offsets[1:] + len(self._values) // self._dtype.itemsize
        ).tobytes()
        self._values += values.astype(self._dtype).tobytes()

    def take(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(self._offsets, np.int64)
        sizes = offsets[slots + 1] - offsets[slots]
        values = np.frombuffer(self._values, self._dtype)[
            arrays.concat_ranges(offsets[slots], sizes)
        ]
        return values, arrays.sizes_to_offsets(sizes)


class WordCache:
    """Caches token ids by word, using hash lookups with an equality check. Cleared when full."""

    def __init__(self, max_bytes: int = _MAX_BYTES) -> None:
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = _ListBuffer(np.uint8), _ListBuffer(np.int32)
        # Sorted entries with a word's hash in the high bits and its buffer slot in the low bits.
        self._index = np.empty(0, np.uint64)

    def _look_up(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each word, or -1 on a cache miss."""
        if not len(self._index):
            return np.full(len(words), -1)
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        entries = self._index.take(self._index.searchsorted(hashes[order]), mode="clip")
        slots[order] = entries & _SLOT_MASK
        is_hit = pc.equal(
            arrays.binary_array(*self._words.take(slots)), words.cast(pa.binary())
        )
        return np.where(is_hit.to_numpy(zero_copy_only=False), slots, -1)

    def _ids_of(self, distinct_words: pa.Array, encode_words: EncodeWords) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(distinct_words, "", " ")
        )
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]) & ~_SLOT_MASK
        slots = self._look_up(distinct_words, hashes)
        if len(misses := np.flatnonzero(slots < 0)):
            slots[misses], words = len(self._index) + np.arange(
                len(misses)
            ), distinct_words.take(misses)
            self._words.extend(*arrays.flatten_bytes(words))
            self._ids.extend(*arrays.flatten_lists(encode_words(words)))
            entries = np.sort(hashes[misses] | slots[misses].view(np.uint64))
            self._index = np.insert(
                self._index, self._index.searchsorted(entries), entries
            )
        return arrays.list_array(*self._ids.take(slots))

    def encode(self, words_by_text: pa.Array, encode_words: EncodeWords) -> pa.Array:
        """Encode each list of words as a single flat list of token ids."""
        dict_encoded = words_by_text.flatten().dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary, encode_words).take(
            dict_encoded.indices
        )
        ids, word_offsets = arrays.flatten_lists(ids_by_word)
        text_offsets = arrays.sizes_to_offsets(words_by_text.value_lengths().to_numpy())
        return arrays.list_array(ids, word_offsets[text_offsets])
