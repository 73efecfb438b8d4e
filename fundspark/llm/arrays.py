"""Executor-side NumPy helpers for hashing, set operations and size-bounded batching."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash

_WINDOW_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 21


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over a column's values to avoid a second in-memory copy of the batch."""
    return (value.as_py() for value in column)


def chunk_by_bytes(texts: Iterable[bytes], target_bytes: int) -> Iterator[list[bytes]]:
    """Group consecutive whole texts into chunks, yielding each once it reaches `target_bytes`."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text)
        chunk_bytes += len(text) + 1
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def release_memory() -> None:
    """Return freed memory to the OS; a reused Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a `mapInArrow` function to call `release_memory` after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of `window_size` tokens; empty if there are fewer."""
    num_windows = max(0, len(tokens) - window_size + 1)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= _WINDOW_HASH_BASE
        hashes += tokens[offset : offset + num_windows]
    return mix64(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in `left` and `right`.

    Multiplies binary presence matrices over the values common to both sides, one block of columns
    at a time to bound memory usage.
    """
    unique_per_side = [distinct(np.concatenate(sets)) for sets in (left, right)]
    common = np.intersect1d(*unique_per_side, assume_unique=True)
    block_size = max(1, _MATRIX_CELLS // max(len(left), len(right)))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for lhs, rhs in zip(
        _iter_presence_matrices(left, common, block_size),
        _iter_presence_matrices(right, common, block_size),
    ):
        sizes += (lhs @ rhs.T).astype(np.int64)
    return sizes


def _iter_presence_matrices(
    sets: Sequence[np.ndarray], common: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    if not len(common):
        return
    values = np.concatenate(sets)
    rows = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(members) for members in sets]
    )
    columns = np.searchsorted(common, values).clip(max=len(common) - 1)
    match_idx = np.flatnonzero(common[columns] == values)
    match_idx = match_idx[np.argsort(columns[match_idx] // block_size, kind="stable")]
    rows, (block_ids, columns) = rows[match_idx], np.divmod(
        columns[match_idx], block_size
    )
    for block_id, start in enumerate(range(0, len(common), block_size)):
        block_slice = slice(*np.searchsorted(block_ids, [block_id, block_id + 1]))
        matrix = np.zeros((len(sets), min(block_size, len(common) - start)), np.float32)
        matrix[rows[block_slice], columns[block_slice]] = 1
        yield matrix
