"""A minimal perfect hash function built from a cascade of bit arrays (Limasset et al., 2017).

A key is assigned to the first level where it does not collide with another remaining key, and its
index is the rank of its bit (the number of set bits before it). A lookup reads 1.6 levels on
average, regardless of the number of keys.
"""

import numpy as np

from fundspark.llm.arrays import distinct, mix64

# One 64-bit word of a level, plus the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("before", "<u4")])
_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    salt = mix64(np.array([level + 1], np.uint64))
    return (mix64(keys ^ salt) % np.uint64(64 * n_words)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build the hash for distinct uint64 keys; return the word count per level and the words."""
    if len(distinct(keys)) < len(keys):
        raise ValueError("a perfect hash function needs distinct keys")
    levels = []
    while len(keys):
        n_words = -(-len(keys) * _BITS_PER_KEY // 64)
        positions = _bit_positions(keys, len(levels), n_words)
        has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[positions]]
    words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
    if levels:
        words["bits"] = np.concatenate(levels)
        words["before"][1:] = np.cumsum(np.bitwise_count(words["bits"]))[:-1]
    return [len(level) for level in levels], words


def lookup_indices(keys: np.ndarray, words_per_level: list[int], words) -> np.ndarray:
    """Return each key's zero-based index. An unknown key gets another key's index, or -1.

    `words` can be any object that returns `WORD_DTYPE` records when indexed by a position array.
    """
    indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offset = 0
    for level, n_words in enumerate(words_per_level):
        if not len(pending):
            break
        word_index, bit_index = np.divmod(
            _bit_positions(keys[pending], level, n_words), 64
        )
        records = words[level_offset + word_index]
        bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
        is_set = (records["bits"] & bit_mask) != 0
        rank = records["before"] + np.bitwise_count(
            records["bits"] & (bit_mask - np.uint64(1))
        )
        indices[pending[is_set]] = rank[is_set]
        pending = pending[~is_set]
        level_offset += n_words
    return indices
