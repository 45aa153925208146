"""Find all close pairs of 64-bit fingerprints using their Hamming distances to fixed pivots.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any pivot. The largest such difference is a lower bound that prunes most pairs,
and the exact distance is computed only for the remaining candidates (Micó et al., 1994).

The distance table also provides the blocking keys. Half of the pivots each differ from the zero
pivot in one pair of bits. A fingerprint's distance to such a pivot, minus its distance to zero,
depends only on those two bits, so flipping ``r`` bits changes at most ``r`` of these offsets. Close
fingerprints therefore match on at least one of ``r + 1`` groups of offsets, and that group's values
identify a cell. An oversized cell is split again on the offsets not yet used in its key.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.limits import Limit
from rentloom.llm.arrays import mix64
from rentloom.sources.scratch import materialize

# Maximum number of fingerprints compared pairwise within a cell. Larger cells are split.
MAX_CELL_SIZE = Limit("spark.rentloom.llm.maxCellSize", 256)

_CELL_PIVOTS = (3 << np.arange(0, 64, 2)).tolist()
_SPREAD_PIVOTS = mix64(np.arange(1, 32)).view(np.int64).tolist()
PIVOTS = [0, *_CELL_PIVOTS, *_SPREAD_PIVOTS]


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def find_close_pairs(points: DataFrame, max_distance: int) -> DataFrame:
    """Return ``left`` and ``right`` row structs whose ``fingerprint`` values differ but are close.

    Every pair within ``max_distance`` bits is returned. The result may contain duplicate pairs.
    """
    if not 0 <= max_distance < len(_CELL_PIVOTS):
        raise ValueError(f"max_distance must be between 0 and {len(_CELL_PIVOTS) - 1}")
    distances = (
        hamming_distance(F.col("fingerprint"), F.lit(p).cast("long")) for p in PIVOTS
    )
    distance_table = points.select(
        F.struct("*").alias("point"),
        F.array(*distances).cast("array<tinyint>").alias("distances"),
    )
    cells = _partition_into_cells(materialize(distance_table), max_distance)

    lower_bounds = (
        F.expr(f"abs(a.distances[{i}] - b.distances[{i}])") for i in range(len(PIVOTS))
    )
    left = F.col("a.point.fingerprint")
    right = F.col("b.point.fingerprint")
    is_candidate = (left < right) & (F.greatest(*lower_bounds) <= max_distance)
    return (
        cells.alias("a")
        .join(cells.alias("b"), (F.col("a.cell") == F.col("b.cell")) & is_candidate)
        .filter(hamming_distance(left, right) <= max_distance)
        .select(F.col("a.point").alias("left"), F.col("b.point").alias("right"))
    )


def _partition_into_cells(distance_table: DataFrame, max_distance: int) -> DataFrame:
    """Replicate rows into cells of bounded size so that every close pair shares a cell."""
    all_offsets = F.sequence(F.lit(1), F.lit(len(_CELL_PIVOTS))).cast("array<tinyint>")
    pending = distance_table.withColumns({"cell": F.lit(0), "undecided": all_offsets})
    max_size = MAX_CELL_SIZE.of(distance_table.sparkSession)
    finalized = []
    while True:
        cells = materialize(_split_cells(pending, max_distance + 1))
        cell_sizes = (
            cells.filter(F.size("undecided") > max_distance).groupBy("cell").count()
        )
        oversized = materialize(cell_sizes.filter(F.col("count") > max_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, cells).drop("undecided")
        finalized.append(cells.join(oversized, "cell", "left_anti"))
        pending = cells.join(oversized, "cell", "left_semi")


def _split_cells(df: DataFrame, n_groups: int) -> DataFrame:
    """Group the unused offsets round-robin, and assign each row to one cell per group."""
    group = F.col("group")
    distances = F.col("distances")
    group_pivots = F.filter("undecided", lambda _, i: i % n_groups == group)
    offsets = F.transform(group_pivots, lambda pivot: distances[pivot] - distances[0])
    return df.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    ).select(
        "point",
        "distances",
        F.xxhash64("cell", group, offsets).alias("cell"),
        F.filter("undecided", lambda _, i: i % n_groups != group).alias("undecided"),
    )
