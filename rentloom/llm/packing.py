"""Bin-pack document pieces into as few training sequences as possible, without splitting any.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first,
each with the longest piece that fits. The smaller pieces are then packed best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram (Krell et al., 2021), whose size depends only on the capacity. Each piece then looks up
its placement by its rank among the pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.llm.expressions import integer_divide
from rentloom.operators.ordered import PRECEDING_FRAME
from rentloom.sources.scratch import materialize_bucketed
from rentloom.sources.tables import create_small_df

# Number of placements collected into one row for the join back to the materialized pieces.
_SLOTS_PER_PARTITION = 1 << 13

_PLACEMENT_SCHEMA = """
    length long, first_rank long, n_pieces long, first_sequence long, per_sequence long, offset long
"""


class Placement(NamedTuple):
    """Equal-length pieces laid out identically in consecutive sequences, starting at ``offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths."""
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = bisect_right(large_lengths, capacity - longest)
        if n_fitting == len(large_lengths) and plan.left[longest] == 1:
            n_fitting -= 1
        pair = [longest, large_lengths[n_fitting - 1]] if n_fitting else [longest]
        sequences = plan.open(
            min(plan.left[length] // pair.count(length) for length in pair)
        )
        for length in pair:
            sequences = plan.fill(sequences, length, per_sequence=1)
            if not plan.left[length]:
                large_lengths.remove(length)
        insort(plan.gaps, sequences)

    for length in sorted(histogram, reverse=True):
        while plan.left[length]:
            gap_idx = bisect_left(plan.gaps, (length,))
            if gap_idx == len(plan.gaps):
                plan.gaps.append(
                    plan.open(-(-plan.left[length] // (capacity // length)))
                )
            gap, first, count = plan.gaps.pop(gap_idx)
            # A sequence that receives a piece of this length stays the best fit until no more fit.
            per_sequence = min(gap // length, plan.left[length])
            n_used = min(count, plan.left[length] // per_sequence)
            insort(
                plan.gaps,
                plan.fill(_SequenceRange(gap, first, n_used), length, per_sequence),
            )
            if n_used < count:
                insort(plan.gaps, _SequenceRange(gap, first + n_used, count - n_used))
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.gaps: list[_SequenceRange] = []
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._n_sequences = 0

    def open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def fill(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        gap, first, count = sequences
        rank = self._histogram[length] - self.left[length]
        n_pieces = count * per_sequence
        offset = self._capacity - gap
        self.placements.append(
            Placement(length, rank, n_pieces, first, per_sequence, offset)
        )
        self.left[length] -= n_pieces
        return _SequenceRange(gap - length * per_sequence, first, count)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a position in a sequence, based on ``doc_id``, ``piece`` and ``length``.

    Adds a zero-based ``sequence_id`` and an ``offset``, overwriting any columns with those names.
    Pieces are contiguous within a sequence. Ties on length are broken by id, so the result does not
    depend on partitioning. Null ids and duplicate rows are packed like any other row. A piece whose
    length is null, below 1 or above ``capacity`` gets nulls. Empty input returns an empty result.

    Only those three columns are shuffled. Others, such as token ids, stay where they are stored.
    """
    bucketed = _materialize_partitions(pieces.drop("sequence_id", "offset"))
    length = F.col("row.length").cast("long")
    lengths = bucketed.select(
        "part", "seat", "row.doc_id", "row.piece", length.alias("length")
    )
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    placements = _places(lengths.filter(fits), capacity).unionByName(
        lengths.filter(~fits), True
    )

    sorted_placements = F.sort_array(
        F.collect_list(F.struct("seat", "sequence_id", "offset"))
    )
    by_partition = placements.groupBy("part").agg(sorted_placements.alias("places"))
    placement = F.get("places", F.col("seat").cast("int"))
    return bucketed.join(by_partition.hint("shuffle_hash"), "part").select(
        "row.*",
        placement.sequence_id.alias("sequence_id"),
        placement.offset.alias("offset"),
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking.

    A sequence has at most as many pieces as tokens, so group size is bounded by the capacity.
    Unassigned pieces are dropped, null ids are listed as nulls, and other columns are ignored.
    Empty input returns an empty result.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        pieces.ids, F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            ids.alias("ids"),
            pieces.doc_id.alias("doc_ids"),
            pieces.offset.alias("offsets"),
        )
    )


def _materialize_partitions(pieces: DataFrame) -> DataFrame:
    """Materialize each ``row`` with its partition id (``part``) and slot index (``seat``).

    The table is bucketed by ``part``, so joining on that column does not shuffle it.
    """
    # These ids are consecutive within a task and start at a multiple of any small power of two.
    rows = pieces.select(
        F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")
    )
    partition_id = integer_divide(F.col("at"), _SLOTS_PER_PARTITION)
    slot = F.col("at") % _SLOTS_PER_PARTITION
    n_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = rows.select(partition_id.alias("part"), slot.alias("seat"), "row")
    return materialize_bucketed(indexed, "part", n_buckets)


def _places(pieces: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = create_small_df(
        pieces.sparkSession, plan_packing(histogram, capacity), _PLACEMENT_SCHEMA
    )

    # The square root bounds both the rows ranked per salt and the salts in the cumulative sum.
    n_salts = math.isqrt(max(histogram.values(), default=1))
    piece_idx = F.col("rank") - F.col("first_rank")
    return (
        _with_salted_rank(pieces, n_salts)
        .join(F.broadcast(plan), "length")
        .filter((piece_idx >= 0) & (piece_idx < F.col("n_pieces")))
        .select(
            "part",
            "seat",
            (
                F.col("first_sequence")
                + integer_divide(piece_idx, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("offset") + piece_idx % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def _with_salted_rank(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Add a zero-based rank per length, salted so that no task sorts all pieces of one length."""
    key_columns = ["doc_id", "piece"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*key_columns), F.lit(n_salts)))
    salt_counts = salted.groupBy("length", "salt").count()
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt").rowsBetween(*PRECEDING_FRAME)
    )
    offsets = salt_counts.select(
        "length", "salt", F.coalesce(n_preceding, F.lit(0)).alias("n_earlier")
    )
    window = Window.partitionBy("length", "salt")
    row_number = F.row_number().over(window.orderBy(*key_columns, "part", "seat"))
    ranked = salted.withColumn("nth", row_number).join(offsets, ["length", "salt"])
    return ranked.withColumn("rank", F.col("n_earlier") + F.col("nth") - 1)
