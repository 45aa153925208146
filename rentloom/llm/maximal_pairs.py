"""Find the periodic runs in a sequence from its overlapping maximal pairs (Brodal et al., 1999).

Two occurrences of a phrase form a maximal pair if both their preceding and their following words
differ. If they are ``period`` apart and at least that long, they cover a span with that period
that cannot be extended in either direction, so no separate extension step is needed.

The following words differ exactly at the lowest common ancestor of two suffixes in the longest
common prefix (LCP) interval tree. Each interval lists its positions by preceding word, and pairs
are drawn from different lists as the intervals are merged bottom-up (Abouelhoda et al., 2004).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rentloom.llm import arrays


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(words: np.ndarray, min_length: int, min_repeats: int) -> list[Run]:
    """Find runs of at least ``min_length`` words and ``min_repeats`` periods.

    ``words`` holds the concatenated word ids of any number of texts. Texts must not share ids, and
    each must end with a unique sentinel. Runs are sorted by start and period.
    """
    min_lcp = min(
        max(min_length, min_repeats * q) - q for q in range(1, min_length + 1)
    )
    suffixes = suffix_array(words)
    lcp_indices, depths = longest_common_prefixes(words, suffixes, min_lcp)

    # Skip subtrees whose suffixes all have the same preceding word: they contain no maximal pair.
    is_left_diverse = (
        words[suffixes[lcp_indices] - 1] != words[suffixes[lcp_indices + 1] - 1]
    )
    _, sizes = arrays.runs(lcp_indices - np.arange(len(lcp_indices)))
    is_candidate = np.repeat(
        arrays.segment_sums(is_left_diverse, arrays.lengths_to_offsets(sizes)) > 0,
        sizes,
    )

    periods: dict[tuple[int, int], int] = {}
    for pair in _find_maximal_pairs(
        words, suffixes, lcp_indices[is_candidate], depths[is_candidate], min_repeats
    ):
        if pair.length >= min_length:
            # Keep the first period: its multiples cover the same span but merge higher in the tree.
            periods.setdefault(pair[:2], pair.period)
    runs = (Run(*span, period) for span, period in periods.items())
    return sorted(runs, key=lambda run: (run.start, run.period))


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffixes = np.arange(len(words))
    ranks = np.empty(len(words), dtype=np.int64)
    tied = np.arange(len(words))
    keys = words
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        starts, sizes = arrays.runs(keys[order])
        ranks[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[suffixes[tied]] * len(words) + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes


def longest_common_prefixes(
    words: np.ndarray, suffixes: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and LCP lengths of suffixes sharing at least ``min_lcp`` words with the next.

    If two adjacent suffixes have the same preceding word, their match ends where the match starting
    one word earlier does. Only the remaining pairs are compared (Kärkkäinen et al., 2009).
    """
    lcp_indices = np.arange(len(words) - 1)
    for depth in range(min_lcp):
        is_match = (
            words[suffixes[lcp_indices] + depth]
            == words[suffixes[lcp_indices + 1] + depth]
        )
        lcp_indices = lcp_indices[is_match]
    by_position = np.argsort(suffixes[lcp_indices])
    starts = suffixes[lcp_indices[by_position]]
    next_starts = suffixes[lcp_indices[by_position] + 1]

    ends = np.zeros(len(starts), dtype=np.int64)
    pending, n_matched = (
        np.flatnonzero(words[starts - 1] != words[next_starts - 1]),
        min_lcp,
    )
    while len(pending):
        offsets = np.arange(n_matched, 2 * n_matched)
        left, right = (
            words.take(pos[pending, None] + offsets, mode="clip")
            for pos in (starts, next_starts)
        )
        is_mismatch = left != right
        ends[pending] = starts[pending] + n_matched + is_mismatch.argmax(axis=1)
        pending, n_matched = pending[~is_mismatch.any(axis=1)], 2 * n_matched

    depths = np.empty_like(ends)
    depths[by_position] = np.maximum.accumulate(ends) - starts
    return lcp_indices, depths


class _SuffixInterval(NamedTuple):
    """A suffix array interval, with its positions in sorted lists keyed by preceding word."""

    first: int
    last: int
    lists: dict[int, array]


def _find_maximal_pairs(
    words: np.ndarray,
    suffixes: np.ndarray,
    lcp_indices: np.ndarray,
    depths: np.ndarray,
    min_repeats: int,
) -> Iterator[Run]:
    """Merge adjacent intervals small-to-large, deepest first, yielding the pairs between them."""
    words, suffixes = memoryview(words), memoryview(suffixes)
    by_endpoint: dict[int, _SuffixInterval] = {}

    def pop_interval(endpoint: int) -> _SuffixInterval:
        if endpoint in by_endpoint:
            return by_endpoint.pop(endpoint)
        return _SuffixInterval(
            endpoint,
            endpoint,
            {words[suffixes[endpoint] - 1]: array("i", [suffixes[endpoint]])},
        )

    merge_order = np.argsort(-depths, kind="stable")
    for boundary, depth in zip(
        memoryview(lcp_indices[merge_order]), memoryview(depths[merge_order])
    ):
        low = pop_interval(boundary)
        high = pop_interval(boundary + 1)
        small, large = (
            (low, high) if boundary - low.first < high.last - boundary else (high, low)
        )
        yield from _find_cross_interval_pairs(
            words, small.lists, large.lists, depth, depth // (min_repeats - 1)
        )
        for left_word, positions in small.lists.items():
            merged = large.lists.setdefault(left_word, array("i"))
            for position in positions:
                insort(merged, position)
        by_endpoint[low.first] = by_endpoint[high.last] = _SuffixInterval(
            low.first, high.last, large.lists
        )


def _find_cross_interval_pairs(
    words: memoryview,
    small: dict[int, array],
    large: dict[int, array],
    depth: int,
    max_period: int,
) -> Iterator[Run]:
    """Yield the spans of pairs that have different preceding words and are within ``max_period``.

    No occurrence starts inside a minimal period, so only a list's two nearest positions are checked.
    """
    for left_word, positions in small.items():
        for position in positions:
            candidate_words = large.keys()
            if len(large) > max_period:
                candidate_words = (
                    candidate_words
                    & words[max(position - max_period - 1, 0) : position + max_period]
                )
                candidate_words |= large.keys() & {words[-1]}
            for candidate_word in candidate_words:
                if candidate_word == left_word:
                    continue
                index = bisect_left(large[candidate_word], position)
                for other_position in large[candidate_word][
                    max(index - 1, 0) : index + 1
                ]:
                    if (period := abs(other_position - position)) <= max_period:
                        yield Run(min(position, other_position), depth + period, period)
