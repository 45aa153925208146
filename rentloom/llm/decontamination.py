"""Find documents that contain a benchmark item, even if its parts are reordered.

A text's seeds are its n-grams of ``min_match`` tokens. Each task joins its documents' seeds with a
broadcast index of the benchmark's seeds, so the corpus is never shuffled. Matching seeds give an
upper bound on an item's coverage, and greedy string tiling runs only on the candidate pairs that
could reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rentloom.limits import Limit
from rentloom.llm import arrays
from rentloom.llm.batches import text_udf
from rentloom.llm.tiling import Tile, greedy_tiles
from rentloom.llm.words import Words
from rentloom.sources.scratch import materialize

# Bytes of benchmark text to index and broadcast at once. The index is about four times as large.
# Larger benchmarks are processed in blocks, with one pass over the corpus per block.
BENCHMARK_BLOCK_BYTES = Limit("spark.rentloom.llm.benchmarkBlockBytes", 32 << 20)

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"

_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
    )
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` whose ``coverage`` reaches ``min_coverage``.

    Tokens are lower-cased runs of letters and digits. Coverage is the fraction of the item's tokens
    in ``tiles``: disjoint runs of at least ``min_match`` tokens that also occur in the document.

    Texts and items that are null, empty or shorter than ``min_match`` match nothing. Texts are
    never truncated. Null IDs are preserved. Duplicate documents each produce their own rows, while
    benchmark items are deduplicated. Other columns are ignored. If either input is empty, so is
    the result.
    """

    def append_matches(acc: DataFrame | None, leaks: Column) -> DataFrame:
        matches = docs.select("doc_id", F.inline(leaks))
        return matches if acc is None else acc.unionByName(matches)

    return _fold_benchmark_blocks(
        append_matches, None, benchmark, min_match, min_coverage
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""

    def drop_matches(clean_docs: DataFrame, leaks: Column) -> DataFrame:
        return clean_docs.where(F.size(leaks) == 0)

    return _fold_benchmark_blocks(
        drop_matches, docs, benchmark, min_match, min_coverage
    )


def _fold_benchmark_blocks(
    step: Callable[[DataFrame, Column], DataFrame],
    result: DataFrame | None,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Fold ``step`` over the benchmark blocks, passing it each block's items found in ``text``.

    The result is materialized between blocks, so only one index is broadcast at a time.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    spark = benchmark.sparkSession
    text = F.make_valid_utf8("text")
    items = benchmark.select(
        F.col("item_id").cast("long"), text.alias("text")
    ).distinct()
    n_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BENCHMARK_BLOCK_BYTES.of(spark))
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index = _SeedIndex.of(block_items.dropna(subset="text").toArrow(), min_match)
        broadcast_index = spark.sparkContext.broadcast(vars(index))
        find_leaks = text_udf(
            partial(_find_leaks, broadcast_index, min_coverage),
            from_arrow_type(_LEAKS_TYPE),
        )
        result = step(result, find_leaks(text))
        if block + 1 < n_blocks:
            result = materialize(result)
            broadcast_index.destroy()
    return result


def _tokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return Words.of(normalized, _ASCII_SEPARATORS)


@dataclass(frozen=True)
class _SeedIndex:
    """The items' concatenated tokens, and their sorted seed hashes with start positions.

    ``may_be_seed`` is a prefilter indexed by a hash's leading bits. It lets most windows skip the
    binary search.
    """

    min_match: int
    item_ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    may_be_seed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, min_match: int) -> _SeedIndex:
        words = _tokenize(items["text"].combine_chunks())
        tokens = words.hashes()
        positions = words.windows(min_match)[0]
        seeds = arrays.window_hashes(tokens, min_match)[positions]
        order = np.argsort(seeds)
        prefilter = np.zeros(max(2 << len(seeds).bit_length(), 1 << 20), dtype=bool)
        prefilter[_leading_bits(seeds, len(prefilter))] = True
        ids = items["item_id"].to_pylist()
        return cls(
            min_match,
            ids,
            tokens,
            words.bounds,
            seeds[order],
            positions[order],
            prefilter,
        )

    def join(
        self, words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching text's index and the sorted benchmark positions of its seeds."""
        seeds = arrays.window_hashes(tokens, self.min_match)
        candidates = np.flatnonzero(
            self.may_be_seed[_leading_bits(seeds, len(self.may_be_seed))]
        )
        lows, highs = (
            np.searchsorted(self.seeds, seeds[candidates], side)
            for side in ("left", "right")
        )
        text_indices = np.searchsorted(words.bounds, candidates, "right") - 1
        hits = np.flatnonzero(
            (lows < highs)
            & (candidates + self.min_match <= words.bounds[text_indices + 1])
        )
        for start, length in zip(*arrays.runs(text_indices[hits])):
            text_hits = hits[start : start + length]
            text_hits = text_hits[np.unique(lows[text_hits], return_index=True)[1]]
            positions = self.places[
                arrays.concat_ranges(
                    lows[text_hits], highs[text_hits] - lows[text_hits]
                )
            ]
            yield text_indices[text_hits[0]], np.sort(positions)

    def within_reach(self, positions: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return the items whose coverage by the seeds at ``positions`` reaches ``min_coverage``.

        Seed coverage is an upper bound on tile coverage.
        """
        items = np.searchsorted(self.bounds, positions, "right") - 1
        newly_covered = np.minimum(
            np.diff(positions, append=len(self.tokens)), self.min_match
        )
        starts, _ = arrays.runs(items)
        items = items[starts]
        covered = np.add.reduceat(newly_covered, starts)
        return items[
            covered / (self.bounds[items + 1] - self.bounds[items]) >= min_coverage
        ]


def _leading_bits(hashes: np.ndarray, n_values: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_values.bit_length())).view(np.int64)


def _find_leaks(shared: Broadcast, min_coverage: float, texts: pa.Array) -> pa.Array:
    index = _SeedIndex(**shared.value)
    words = _tokenize(texts)
    tokens = words.hashes()
    leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text_idx, positions in index.join(words, tokens):
        text_tokens = tokens[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        for item_idx in index.within_reach(positions, min_coverage):
            item_tokens = index.tokens[
                index.bounds[item_idx] : index.bounds[item_idx + 1]
            ]
            tiles = greedy_tiles(item_tokens, text_tokens, index.min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= min_coverage:
                leaks[text_idx].append(
                    (index.item_ids[item_idx], coverage, sorted(tiles))
                )
    return pa.array(leaks, _LEAKS_TYPE)
