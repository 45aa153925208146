"""Memoize expensive per-word functions to reduce repeated Python calls."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rentloom.llm.arrays import lengths_to_offsets, concat_ranges
from rentloom.llm.words import Words, hash_halves

WordFunction = Callable[[bytes], Sequence[int]]

# The hash table takes 48 MiB, and the cached values at most 32 MiB.
_SLOT_BITS = 21
_MAX_CACHED_VALUES = 1 << 23


class WordCache:
    """A direct-mapped cache of results for short words. A collision evicts the older entry."""

    def __init__(self, word_fn: WordFunction):
        self._function = word_fn
        self._numbers = array("I")
        self._table = np.zeros((1 << _SLOT_BITS, 3), dtype=np.uint64)

    def apply(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 results for all words and each text's offset into them."""
        if len(self._numbers) > _MAX_CACHED_VALUES:
            self._table[:], self._numbers = 0, array("I")
        heads, tails, is_long = words.halves()
        slots = (hash_halves(heads, tails) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        cached_heads, cached_tails, spans = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_heads != heads) | (cached_tails != tails) | is_long
        )

        uncached_words = replace(
            words, starts=words.starts[misses], ends=words.ends[misses]
        )
        word_ids, unique_indices = uncached_words.numbered()
        spans[misses] = self._work_out(uncached_words.spellings(unique_indices))[
            word_ids
        ]
        to_cache = misses[unique_indices][~is_long[misses[unique_indices]]]
        self._table[slots[to_cache]] = np.column_stack(
            (heads[to_cache], tails[to_cache], spans[to_cache])
        )

        starts = spans.astype(np.int64) >> 32
        lengths = spans.astype(np.int32)
        values = np.frombuffer(self._numbers, np.uint32).take(
            concat_ranges(starts, lengths)
        )
        return values, lengths_to_offsets(lengths)[words.bounds]

    def _work_out(self, words: list[bytes]) -> np.ndarray:
        """Compute and store each word's result. Return spans packed as ``start << 32 | length``."""
        results = list(map(self._function, words))
        lengths = np.fromiter(map(len, results), np.int64, len(results))
        starts = len(self._numbers) + lengths_to_offsets(lengths)[:-1]
        self._numbers.fromlist(list(chain.from_iterable(results)))
        return starts << 32 | lengths


def make_worker_cache(
    spark: SparkSession, factory: Callable[..., WordFunction], **arguments: object
) -> Callable[[], WordCache]:
    """Return a getter for a per-worker cache that memoizes ``factory(**arguments)``.

    The cache is stored with the broadcast arguments, which a Python worker retains across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_cache() -> WordCache:
        if "memo" not in broadcast.value:
            _release_freed_memory()
            broadcast.value["memo"] = WordCache(factory(**broadcast.value["arguments"]))
        return broadcast.value["memo"]

    return get_cache


def _release_freed_memory() -> None:
    """Release memory that allocators retain from earlier jobs, to make room for a new cache."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
