"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_000_007


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to a length of `min_match`.

    Ties resolve to the earliest position in `item`, then in `text`. None tokens never match.
    """
    item, text, tiles = list(item), list(text), []
    search_length = min(len(item), len(text))
    while search_length >= min_match:
        heap = list(_find_maximal_matches(item, text, search_length))
        heapq.heapify(heap)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            is_unmarked = [
                None not in (item[i + k], text[j + k]) for k in range(-neg_length)
            ]
            if all(is_unmarked):
                tiles.append(Tile(i, j, len(is_unmarked)))
                item[i : i + len(is_unmarked)] = text[j : j + len(is_unmarked)] = [
                    None
                ] * len(is_unmarked)
                continue
            for run_is_unmarked, run in groupby(
                range(len(is_unmarked)), is_unmarked.__getitem__
            ):
                offsets = list(run)
                if run_is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        heap, (-len(offsets), i + offsets[0], j + offsets[0])
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    item: list, text: list, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, i, j) for each maximal match of at least `search_length` unmarked tokens."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _rolling_hashes(item, search_length):
        starts_by_hash[window_hash].append(i)

    def tokens_match(i: int, j: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= j < len(text)
        return in_bounds and item[i] is not None and item[i] == text[j]

    for j, window_hash in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for i in starts_by_hash.get(window_hash, ()):
            if not tokens_match(i - 1, j - 1):
                length = 0
                while tokens_match(i + length, j + length):
                    length += 1
                if length >= search_length:
                    yield -length, i, j


def _rolling_hashes(tokens: list, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of `window_size` unmarked tokens."""
    base_power = pow(_HASH_BASE, window_size, _MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - window_size] * base_power if run_length > window_size else 0
        )
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _MODULUS
        if run_length >= window_size:
            yield end - window_size + 1, window_hash
