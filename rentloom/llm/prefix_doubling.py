"""Rank the suffixes of many strings by prefix doubling (Manber and Myers, 1993).

A position's rank at depth ``h`` is the first position with the same ``h``-byte prefix. Two
positions match to depth ``2h`` if and only if both their ranks and the ranks ``h`` bytes later
match. Each iteration therefore sorts these rank pairs in Spark and reranks. Once a position is
unique, it is permanently discarded (Dementiev et al., 2008).

Within a repeated passage, the position and ranks all increase by one per byte. Rows are therefore
run-length encoded: each represents ``length`` such positions, which are expanded only inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rentloom.llm import arrays
from rentloom.llm.batches import Batches
from rentloom.llm.buckets import BUCKET_BYTES, BucketExchange, RecordChunk, task_count
from rentloom.llm.expressions import integer_divide
from rentloom.llm.minimisers import NO_HOT_MINIMISERS, super_kmers, profile_minimisers
from rentloom.llm.words import text_bytes
from rentloom.sources.scratch import materialize

# Initial ranks are computed by comparing up to this many bytes directly.
_MAX_INITIAL_DEPTH = 32

# A position's upper bits are its shard id. A shard is the set of strings whose ranks one task
# holds at a time.
_SHARD_SHIFT = 32

# Runs are split at rank block boundaries so that equal pairs share a sort key.
_BLOCK_BITS = 8

_RUNS_PER_BATCH = 4096
_UNIQUE_RANK = np.iinfo(np.int64).max
_RANK_COLUMNS = ["position", "length", "rank"]
_RANK_SCHEMA = "position long, length long, rank long"


def offset_to_position(offset: Column, bucket_bytes: int) -> Column:
    """Convert a string's global offset, with one separator byte between strings, to a position."""
    shard_size = max(bucket_bytes // _MAX_INITIAL_DEPTH, 1)
    return (
        F.shiftleft(integer_divide(offset, shard_size), _SHARD_SHIFT)
        + offset % shard_size
    )


def shard_task_count(strings: DataFrame) -> int:
    """Return the number of tasks these strings need. A shard's runs take a third of a bucket."""
    spark = strings.sparkSession
    max_position = strings.agg(F.max("position")).first()[0] or 0
    return task_count(
        spark, ((max_position >> _SHARD_SHIFT) + 1) * BUCKET_BYTES.of(spark) // 3
    )


def group_by_shard(df: DataFrame, n_tasks: int) -> GroupedData:
    return _repartition_by_shard(df, n_tasks).groupBy("shard")


def find_repeated_positions(strings: DataFrame, depth: int, n_tasks: int) -> DataFrame:
    """Return the runs of positions whose next ``depth`` bytes also occur at an earlier position.

    ``strings`` is a materialized DataFrame of short byte strings in ``data``, each at least
    ``depth`` bytes long, with the ``position`` of each string's first byte. Runs may overlap.
    """
    depths = [depth]
    while depths[0] > _MAX_INITIAL_DEPTH:
        depths.insert(0, (depths[0] + 1) // 2)

    ranks = _compute_initial_ranks(strings, depths[0], n_tasks)
    for current_depth, next_depth in zip(depths, depths[1:]):
        paired = materialize(
            _pair_ranks(ranks, next_depth - current_depth, n_tasks), free_shuffles=True
        )
        pairs = paired.filter(F.isnotnull("next_rank"))
        ranks = paired.filter(F.isnull("next_rank")).drop("next_rank")
        if pairs.isEmpty():
            break
        key = [F.shiftright("rank", _BLOCK_BITS), F.col("next_rank") - F.col("rank")]
        sorted_pairs = pairs.repartition(n_tasks, *key).sortWithinPartitions(
            *key, "position"
        )
        ranks = ranks.unionByName(
            sorted_pairs.mapInArrow(_compute_new_ranks, _RANK_SCHEMA)
        )
    return ranks.filter(F.col("rank") < F.col("position")).drop("rank")


def _repartition_by_shard(df: DataFrame, n_tasks: int) -> DataFrame:
    shard = F.shiftright("position", _SHARD_SHIFT).cast("int")
    return df.withColumn("shard", shard).repartitionById(n_tasks, "shard")


def _compute_initial_ranks(strings: DataFrame, depth: int, n_tasks: int) -> DataFrame:
    """Rank positions by their first ``depth`` bytes, which are shuffled as super-k-mers.

    Shards are sent in order, so a bucket receives the earliest occurrence of each prefix first.
    """

    def extract_super_kmers(
        batches: Batches, hot_minimisers: np.ndarray
    ) -> Iterator[tuple]:
        rows = (
            row
            for b in batches
            for row in zip(b["position"].tolist(), b["data"].tolist())
        )
        for shard, shard_rows in groupby(rows, lambda row: row[0] >> _SHARD_SHIFT):
            string_positions, contents = zip(*shard_rows)
            data = np.frombuffer(b"".join(contents), np.uint8)
            offsets = arrays.lengths_to_offsets(
                np.array([len(content) for content in contents])
            )
            window_starts = arrays.concat_ranges(
                offsets[:-1], np.diff(offsets) - depth + 1
            )
            hash_fn = partial(arrays.byte_hashes, data)
            minimisers, idx, n_windows = super_kmers(
                hash_fn, window_starts, depth, depth // 2, hot_minimisers
            )
            starts = window_starts[idx]
            shifts = (string_positions - offsets[:-1])[
                offsets.searchsorted(starts, "right") - 1
            ]
            yield shard, data, starts, starts + shifts, minimisers, n_windows + depth - 1

    def build_chunks(batches: Batches) -> Iterator[RecordChunk]:
        for shard, data, starts, positions, minimisers, sizes in extract_super_kmers(
            batches, hot_minimisers
        ):
            runs = arrays.binary_array(
                data[arrays.concat_ranges(starts, sizes)],
                arrays.lengths_to_offsets(sizes),
            )
            yield shard, pa.record_batch(
                {"position": positions, "route": minimisers, "data": runs}
            )

    shards = (
        _repartition_by_shard(strings, n_tasks)
        .select("position", "data")
        .sortWithinPartitions("position")
    )
    n_bytes, hot_minimisers = profile_minimisers(
        shards,
        lambda batches: (
            chunk[-2:] for chunk in extract_super_kmers(batches, NO_HOT_MINIMISERS)
        ),
    )
    exchange = BucketExchange(
        "route", partial(_rank_prefixes, depth=depth), _RANK_SCHEMA
    )
    return exchange.run(shards, ["position"], build_chunks, n_bytes)


def _rank_prefixes(
    records: pa.RecordBatch, depth: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the prefix ranks, and the super-k-mers that contain a prefix's first occurrence."""
    position, route = arrays.columns(records, "position", "route")
    candidates = np.flatnonzero(arrays.is_duplicated(route))
    encoded = records["data"].take(candidates).dictionary_encode()
    data, offsets = text_bytes(encoded.dictionary)
    n_prefixes = np.diff(offsets) - depth
    codes = encoded.indices.to_numpy()
    window_starts = arrays.concat_ranges(offsets[:-1], n_prefixes)
    order, counts = arrays.sort_windows(data, window_starts, depth)
    classes = np.empty(len(data), dtype=np.int32)
    classes[window_starts[order]] = np.repeat(np.arange(len(counts)), counts)

    classes = classes[arrays.concat_ranges(offsets[codes], n_prefixes[codes])]
    ranks, has_first_occurrence = _rank_runs(
        position[candidates], n_prefixes[codes], classes
    )
    keep_mask = np.ones(records.num_rows, dtype=bool)
    keep_mask[candidates] = has_first_occurrence
    return ranks, records.filter(keep_mask)


def _pair_ranks(ranks: DataFrame, offset: int, n_tasks: int) -> DataFrame:
    """Pair each rank with the one ``offset`` positions later, and rerank locally within each shard.

    Only a pair's first occurrence in each shard reaches the global sort, which avoids skew from
    frequent passages. The others get that occurrence as a provisional rank, with null ``next_rank``.
    """

    def pair_shard_ranks(shard: pa.Table) -> pa.Table:
        base, rank = _expand_rank_runs(shard, offset)
        idx = np.flatnonzero(
            (rank[:-offset] != _UNIQUE_RANK) & (rank[offset:] != _UNIQUE_RANK)
        )
        first, second = rank[idx], rank[idx + offset]
        block = first >> _BLOCK_BITS
        delta = second - first
        starts, lengths = arrays.runs(
            idx - np.arange(len(idx)), first - idx, block, delta
        )
        pairs = pa.record_batch(
            [idx[starts] + base, lengths, first[starts], second[starts]],
            names=[*_RANK_COLUMNS, "next_rank"],
        )
        sorted_pairs = pairs.take(np.lexsort((delta[starts], block[starts])))
        reranked = [
            pa.table(part) for parts in _rerank([sorted_pairs]) for part in parts
        ]
        return pa.concat_tables(
            [pa.table(pairs[:0]), *reranked], promote_options="default"
        )

    return group_by_shard(ranks, n_tasks).applyInArrow(
        pair_shard_ranks, f"{_RANK_SCHEMA}, next_rank long"
    )


def _expand_rank_runs(shard: pa.Table, padding: int) -> tuple[int, np.ndarray]:
    """Return a shard's first ranked position, and the final rank of each position from there on."""
    position, length, rank = arrays.columns(shard, "position", "length", "rank")
    base = position.min()
    ranks = np.full((position + length).max() - base + padding, _UNIQUE_RANK)
    np.minimum.at(
        ranks,
        arrays.concat_ranges(position - base, length),
        arrays.concat_ranges(rank, length),
    )
    # A rank inside this shard may be provisional. The position it points to holds the final rank.
    is_local = (ranks >= base) & (ranks != _UNIQUE_RANK)
    ranks[is_local] = ranks[ranks[is_local] - base]
    return base, ranks


def _compute_new_ranks(batches: Batches) -> Batches:
    return (ranks for ranks, _ in _rerank(batches))


def _rerank(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield new ranks for sorted runs of pairs, and the runs containing a pair's first occurrence.

    Only those runs are carried over between batches, so a key may have any number of other runs.
    """
    carryover = []
    for batch in batches:
        for start in range(0, batch.num_rows, _RUNS_PER_BATCH):
            chunk = batch.slice(start, _RUNS_PER_BATCH)
            pairs = pa.concat_batches([*carryover, chunk])
            position, length, rank, next_rank = arrays.columns(
                pairs, *pairs.column_names
            )
            key = np.cumsum(
                arrays.key_change_mask(rank >> _BLOCK_BITS, next_rank - rank)
            )
            classes = arrays.concat_ranges(
                (key << _BLOCK_BITS) + rank % (1 << _BLOCK_BITS), length
            )
            ranks, has_first_occurrence = _rank_runs(position, length, classes)
            carryover = [pairs.filter(has_first_occurrence & (key == key[-1]))]
            yield ranks, chunk.filter(has_first_occurrence[-chunk.num_rows :])


def _rank_runs(
    starts: np.ndarray, lengths: np.ndarray, classes: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rank each position in the runs by the first position in its equivalence class.

    Returns the ranks of non-unique positions, and a mask of the runs containing a first occurrence.
    """
    positions = arrays.concat_ranges(starts, lengths)
    class_sizes = np.bincount(classes)
    first_positions = np.full(len(class_sizes), _UNIQUE_RANK)
    np.minimum.at(first_positions, classes, positions)
    lags = positions - first_positions.take(classes)
    is_duplicate = (class_sizes > 1).take(classes)
    run_starts = arrays.lengths_to_offsets(lengths)[:-1]
    is_boundary = arrays.key_change_mask(lags, is_duplicate)
    is_boundary[run_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    position = positions[boundaries]
    length = np.diff(boundaries, append=len(positions))
    ranks = pa.record_batch(
        [position, length, position - lags[boundaries]], _RANK_COLUMNS
    )
    return ranks.filter(is_duplicate[boundaries]), np.logical_or.reduceat(
        lags == 0, run_starts
    )
