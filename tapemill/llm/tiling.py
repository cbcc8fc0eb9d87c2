"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    """A match of ``length`` tokens, beginning at ``item_start`` in the item and at ``start`` in the text."""

    item_start: int
    start: int
    length: int


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing = (
            tokens[position - length] * outgoing_weight if run_length > length else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing) % _MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash


def _maximal_matches(item: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended in either direction."""
    item_starts = defaultdict(list)
    for item_start, window_hash in _rolling_hashes(item, min_length):
        item_starts[window_hash].append(item_start)

    def tokens_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= j < len(text)
            and item[i] is not None
            and item[i] == text[j]
        )

    for start, window_hash in _rolling_hashes(text if item_starts else (), min_length):
        for item_start in item_starts.get(window_hash, ()):
            if not tokens_match(item_start - 1, start - 1):
                length = 0
                while tokens_match(item_start + length, start + length):
                    length += 1
                if length >= min_length:
                    yield Tile(item_start, start, length)


def greedy_tiles(item: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, until none has at least ``min_match`` tokens.

    Ties are broken by earliest position in the item, then in the text. ``None`` tokens never match.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(len(item), 2 * min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        queue = sorted(
            (-match.length, match)
            for match in _maximal_matches(item, text, search_length)
        )
        while queue:
            _, match = heapq.heappop(queue)
            i, j, length = match
            unmarked = [
                item[i + offset] is not None and text[j + offset] is not None
                for offset in range(length)
            ]
            if all(unmarked):
                item[i : i + length] = text[j : j + length] = [None] * length
                tiles.append(match)
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(offsets)) >= search_length:
                    heapq.heappush(
                        queue,
                        (
                            -len(offsets),
                            Tile(i + offsets[0], j + offsets[0], len(offsets)),
                        ),
                    )
    return tiles
