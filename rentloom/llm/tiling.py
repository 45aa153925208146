"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from rentloom.llm.arrays import window_hashes, sliding_window_min


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.is_free = np.ones(len(tokens), dtype=bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(sliding_window_min(self.is_free, length))
        return starts, window_hashes(self.tokens, length)[starts]


def greedy_tiles(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the
    item, then in the text. The next match length is found by binary search using window hashes,
    which avoids enumerating all matches in highly repetitive sequences.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)

    def has_match(length: int) -> bool:
        return np.isin(item.free_windows(length)[1], text.free_windows(length)[1]).any()

    tiles: list[Tile] = []
    lengths = range(min(len(item_tokens), len(text_tokens)), min_match - 1, -1)
    while (idx := bisect_left(lengths, True, key=has_match)) < len(lengths):
        tiles += _mark_matches(item, text, lengths[idx])
        lengths = lengths[idx + 1 :]
    return tiles


def _mark_matches(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = np.isin(text_hashes, item_hashes)
    starts_by_hash: dict[int, list[int]] = {}
    for start, hash_key in zip(
        text_starts[is_shared][::-1], text_hashes[is_shared][::-1].tolist()
    ):
        starts_by_hash.setdefault(hash_key, []).append(int(start))

    tiles = []
    for item_start, hash_key in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(item_start, item_start + length)
        while starts_by_hash.get(hash_key) and item.is_free[item_span].all():
            text_start = starts_by_hash[hash_key].pop()
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free[text_span].all()
                and (item.tokens[item_span] == text.tokens[text_span]).all()
            ):
                item.is_free[item_span] = text.is_free[text_span] = False
                tiles.append(Tile(item_start, text_start, length))
    return tiles
