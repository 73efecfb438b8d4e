"""Shingling, MinHash signatures, LSH band keys, and exact and approximate similarity checks."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from fundspark.llm.arrays import (
    distinct,
    intersection_sizes,
    mix64,
    hash_windows,
    hash_words,
)

_SHINGLE_BATCH_SIZE = 256
_HASH_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle, and a text without words
    has none. Two sets are similar if their Jaccard similarity is at least `min_percent` percent.
    The number of LSH bands and the signature check's threshold are derived from `miss_rate`, the
    probability that each of these stages misses a pair exactly at the similarity threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    rows_per_band: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "min_percent and miss_rate must lie strictly inside their ranges"
            )

    @property
    def n_bands(self) -> int:
        band_match_probability = (self.min_percent / 100) ** self.rows_per_band
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_probability))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as 64-bit hashes in ascending order."""
        word_hashes = hash_words(text.lower().split())
        return distinct(
            hash_windows(word_hashes, max(1, min(self.shingle_words, len(word_hashes))))
        )

    def sets_are_similar(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        left_sets, right_sets = (
            [np.frombuffer(raw, np.uint64) for raw in side] for side in (left, right)
        )
        intersection = intersection_sizes(left_sets, right_sets)
        union = (
            np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
            - intersection
        )
        return 100 * intersection >= self.min_percent * union


class MinHasher:
    """MinHash with one multiply-add-shift hash (a strongly universal family) per signature row."""

    def __init__(self, similarity: SimilarityConfig):
        self._shape = (similarity.n_bands, similarity.rows_per_band)
        n = math.prod(self._shape)
        p = similarity.min_percent / 100
        seeds = mix64(
            np.arange(1, 3 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        self._factors, self._terms, self._salts = seeds.reshape(3, n)
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            for k in range(n + 1)
        )
        self.min_agreements = sum(
            cdf <= similarity.miss_rate for cdf in accumulate(binomial_pmf)
        )

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the LSH band keys and the signature, which keeps one byte per MinHash value."""
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> _HASH_SHIFT
            ) * self._factors
            hashes += self._terms
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        rows = mix64((min_hashes >> _HASH_SHIFT) + self._salts)
        return (
            rows.reshape(self._shape).sum(axis=1).view(np.int64),
            rows.astype(np.uint8).tobytes(),
        )

    def signatures_agree(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        right_matrix = np.frombuffer(b"".join(right), np.uint8).reshape(len(right), -1)
        agreements = [
            (right_matrix == np.frombuffer(signature, np.uint8)).sum(axis=1)
            for signature in left
        ]
        return np.array(agreements) >= self.min_agreements
