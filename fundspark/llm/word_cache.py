"""A compact cache from words to their raw token IDs, with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundspark.llm.arrays import mix64

_SLOTS = 1 << 22
_MAX_BYTES = 1 << 25


class WordCache:
    """Caches token IDs until full, without eviction, since frequent words tend to appear early.

    The cache is direct-mapped: each word hashes to one slot and is compared with the word stored
    there. A hash collision therefore causes re-encoding, never a wrong result.
    """

    def __init__(self):
        # Entry 0 is the empty word, which has no IDs and acts as the sentinel for free slots.
        self._entry_in_slot = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._ids = pa.array([b""])

    def ids_of(
        self, words: pa.BinaryArray, encode: Callable[[bytes], bytes]
    ) -> pa.BinaryArray:
        dict_encoded = words.dictionary_encode()
        slots = _hash_words(dict_encoded.dictionary)
        entries = self._entry_in_slot[slots]
        is_miss = np.asarray(
            pc.not_equal(self._words.take(entries), dict_encoded.dictionary)
        )
        new_words = dict_encoded.dictionary.filter(is_miss)
        new_ids = pa.array(list(map(encode, np.asarray(new_words))), pa.binary())
        ids = pc.replace_with_mask(self._ids.take(entries), pa.array(is_miss), new_ids)

        if self._words.nbytes + self._ids.nbytes < _MAX_BYTES:
            is_free = entries[is_miss] == 0
            new_entries = len(self._words) + np.arange(is_free.sum())
            self._words = pa.concat_arrays([self._words, new_words.filter(is_free)])
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_free)])
            self._entry_in_slot[slots[is_miss][is_free]] = new_entries
        return ids.take(dict_encoded.indices)


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word to a slot, using its length and its first and last eight bytes."""
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1, 4 * words.offset)
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint64)
    padded = data_buffer.to_pybytes() + bytes(8)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefixes = uint64_windows[starts] << excess_bits
    suffixes = uint64_windows[np.maximum(starts, offsets[1:] - 8)] << excess_bits
    return mix64(mix64(prefixes + lengths) + suffixes) % _SLOTS
