"""Group consecutive windows by minimiser so they can be shuffled to a bucket as one record.

A window's minimiser is the smallest hash among its n-grams, so equal windows have equal minimisers
and adjacent windows usually share one (Deorowicz et al., 2015). A run of windows with the same
minimiser is a super-k-mer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm import arrays
from rentloom.llm.batches import Batches, map_batches
from rentloom.llm.buckets import BUCKET_BYTES
from rentloom.sources.scratch import materialize

NO_HOT_MINIMISERS = np.empty(0, dtype=np.int64)

# Caps the list of hot minimisers sent to every task at 8 MiB. Any beyond the cap only make
# their buckets larger than planned.
_MAX_HOT_MINIMISERS = 1 << 20

# A minimiser is hot above this fraction of a bucket. That threshold spans about this many
# rounding steps, which gives a relative standard error of 1/8.
_HOT_SHARE, _STEPS_TO_HOT = 0.25, 64

# Per-record overhead of a super-k-mer, excluding its text.
_RECORD_BYTES = 24


def super_kmers(
    hash_ngrams: Callable[[int], np.ndarray],
    window_starts: np.ndarray,
    window: int,
    ngram_size: int,
    hot_minimisers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each super-k-mer's minimiser, index into ``window_starts`` and window count.

    ``hash_ngrams(width)`` hashes every n-gram of the given width. A window whose minimiser is in
    ``hot_minimisers`` uses its own hash instead, which reduces skew by spreading the contexts of a
    common phrase over all buckets. No super-k-mer contains duplicate windows, even in periodic text.
    """
    ngram_hashes = hash_ngrams(ngram_size).view(np.int64)
    minimisers = arrays.sliding_window_min(ngram_hashes, window - ngram_size + 1).take(
        window_starts
    )
    # A run ends where windows are skipped, and where its minimiser is about to leave the window.
    ends_run = (np.diff(window_starts, append=0) != 1) | (
        ngram_hashes.take(window_starts) == minimisers
    )

    def split_runs() -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            arrays.key_change_mask(minimisers) | np.roll(ends_run, 1)
        )
        return starts, np.diff(starts, append=len(window_starts))

    starts, lengths = split_runs()
    is_hot = np.isin(minimisers[starts], hot_minimisers)
    if is_hot.any():
        hot_windows = arrays.concat_ranges(starts[is_hot], lengths[is_hot])
        minimisers[hot_windows] = hash_ngrams(window).view(np.int64)[
            window_starts[hot_windows]
        ]
        starts, lengths = split_runs()
    return minimisers[starts], starts, lengths


def profile_minimisers(
    df: DataFrame,
    compute_sizes: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> tuple[int, np.ndarray]:
    """Return the total bytes of all super-k-mers and the hot minimisers that would skew buckets.

    ``compute_sizes`` yields the minimisers and text sizes of the super-k-mers in batches. Tasks
    report weights in coarse steps, using stochastic rounding to keep the sums unbiased. This drops
    most rare minimisers before the shuffle but still detects one spread across many tasks. The
    result only affects partitioning, never which windows count as duplicates.
    """
    hot_bytes = BUCKET_BYTES.of(df.sparkSession) * _HOT_SHARE
    step = math.ceil(hot_bytes / _STEPS_TO_HOT)

    def aggregate_weights(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for minimisers, sizes in compute_sizes(batches):
            order = np.argsort(minimisers)
            sizes = sizes + _RECORD_BYTES
            starts, _ = arrays.runs(minimisers[order])
            exact = np.add.reduceat(sizes[order], starts)
            rounded = (exact + rng.integers(step, size=len(exact))) // step * step
            weights = pa.record_batch(
                {"minimiser": minimisers[order[starts]], "n_bytes": rounded}
            )
            yield weights.filter(rounded > 0)
            yield pa.record_batch([[None], [sizes.sum()]], schema=weights.schema)

    weights = map_batches(df, aggregate_weights, "minimiser long, n_bytes long")
    totals = materialize(
        weights.groupBy("minimiser").agg(F.sum("n_bytes").alias("n_bytes"))
    )
    n_bytes = totals.filter(F.isnull("minimiser")).agg(F.sum("n_bytes")).first()[0] or 0
    hot_keys = totals.filter(F.isnotnull("minimiser") & (F.col("n_bytes") > hot_bytes))
    top_keys = hot_keys.orderBy(F.desc("n_bytes")).limit(
        min(math.ceil(n_bytes / hot_bytes), _MAX_HOT_MINIMISERS)
    )
    return n_bytes, top_keys.toArrow()["minimiser"].to_numpy()
