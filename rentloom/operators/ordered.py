"""Running aggregates, ranks and nearest-value joins that scale to skewed groups.

A window partitioned by group alone sorts the largest group in one task. Here the rows are first
range-partitioned into slices of bounded size. Window functions run within each slice, and their
results are merged with partial aggregates of the other slices (one row per group and slice).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.limits import ROWS_PER_SLICE
from rentloom.operators.lookup import drop_null_rows
from rentloom.operators.sizing import checkpoint_and_measure
from rentloom.sources.scratch import checkpoint

_SLICE = "_slice"

# Window frames: the rows before the current row, the rows after it, and the whole group.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
FOLLOWING_FRAME = (1, Window.unboundedFollowing)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to merge two partial results."""

    value: Column
    frame: tuple[int, int]
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    of_no_rows: int | None = None

    @classmethod
    def total(cls, value: Column, frame: tuple[int, int]) -> RunningAggregate:
        return cls(value, frame, F.sum, operator.add, of_no_rows=0)

    @classmethod
    def maximum(cls, value: Column, frame: tuple[int, int]) -> RunningAggregate:
        return cls(value, frame, F.max, F.greatest)

    @classmethod
    def minimum(cls, value: Column, frame: tuple[int, int]) -> RunningAggregate:
        return cls(value, frame, F.min, F.least)

    def over(
        self, value: Column, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*group_by)
        if self.frame == FOLLOWING_FRAME:
            # Reverse the sort: Spark rescans a shrinking frame for every row, but updates a
            # growing frame incrementally.
            window = window.orderBy(*map(F.desc, order_by)).rowsBetween(
                *PRECEDING_FRAME
            )
        else:
            window = window.orderBy(*order_by).rowsBetween(*self.frame)
        return F.coalesce(self.aggregate(value).over(window), F.lit(self.of_no_rows))


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    min_slices: int = 1,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates. ``order_by`` must be unique within each group."""
    sized_table = checkpoint_and_measure(df.withColumn(_SLICE, F.lit(0)))
    n_slices = max(
        math.ceil(sized_table.n_rows / ROWS_PER_SLICE.of(df.sparkSession)), min_slices
    )
    sliced_df = sized_table.rows
    if n_slices > 1:
        # Range bounds are sampled, so checkpoint the slice IDs to keep them stable across reads.
        partitioned_df = sliced_df.repartitionByRange(n_slices, *group_by, *order_by)
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )

    slice_aggs = {
        name: spec.over(spec.value, [*group_by, _SLICE], order_by)
        for name, spec in aggregates.items()
    }
    if n_slices <= 1:
        return sliced_df.withColumns(slice_aggs).drop(_SLICE)

    def merge_partials(name: str, spec: RunningAggregate) -> Column:
        cross_slice_agg = F.col(f"_carried_{name}")
        return (
            cross_slice_agg
            if spec.frame == UNBOUNDED_FRAME
            else spec.merge(slice_aggs[name], cross_slice_agg)
        )

    # Use a struct as the join key so that null group keys also match.
    slice_key = F.struct(*group_by, _SLICE).alias("_slice_key")
    partials_df = sliced_df.groupBy(*group_by, _SLICE).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_slice_df = partials_df.select(
        slice_key,
        *(
            spec.over(F.col(name), group_by, [_SLICE]).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    return (
        sliced_df.select("*", slice_key)
        .join(cross_slice_df, "_slice_key")
        .select(
            *df.columns,
            *(merge_partials(*item).alias(item[0]) for item in aggregates.items()),
        )
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "ordinal",
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by ``order_by``."""
    numbered_df = with_running_aggregates(
        df,
        group_by,
        order_by,
        **{name: RunningAggregate.total(F.lit(1), PRECEDING_FRAME)},
    )
    return numbered_df.withColumn(name, F.col(name) + 1)


def rank_descending(df: DataFrame, by: str, name: str) -> DataFrame:
    """Rank rows descending on ``by``, with nulls last and ties broken by the ``name`` column.

    The 1-based rank is added as ``ordinal``, directly after ``name``.
    """
    keyed_df = df.withColumns({"_is_null": F.isnull(by), "_negated": -F.col(by)})
    ranked_df = with_row_number(keyed_df, ["_is_null", "_negated", name])
    return ranked_df.select(name, F.col("ordinal").cast("int"), *df.drop(name).columns)


def nearest_value_join(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    label_col: str,
) -> DataFrame:
    """Return the label of the nearest-valued candidate with the same keys for each distinct probe.

    Ties resolve to the smallest label, and unmatched probes are dropped. Both inputs are unioned
    and sorted, and each probe is compared only with the preceding and following candidates, which
    avoids a many-to-many join.
    """
    match_cols = [*keys, value_col]
    # Deduplicate candidates with the same value: only the smallest label can be selected.
    merged_df = (
        drop_null_rows(probes_df, match_cols)
        .select(*match_cols, F.lit(True).alias("_is_probe"))
        .unionByName(
            drop_null_rows(candidates_df, [*match_cols, label_col]).select(
                *match_cols, label_col
            ),
            True,
        )
        .groupBy(*match_cols)
        .agg(F.max("_is_probe").alias("_is_probe"), F.min(label_col).alias(label_col))
    )
    candidate = F.when(F.isnotnull(label_col), F.struct(value_col, label_col))
    neighbours_df = with_running_aggregates(
        merged_df,
        keys,
        [value_col],
        _below=RunningAggregate.maximum(candidate, PRECEDING_FRAME),
        _above=RunningAggregate.minimum(candidate, FOLLOWING_FRAME),
    )

    def score_neighbour(neighbour: Column) -> Column:
        distance = F.abs(neighbour[value_col] - F.col(value_col)).alias("distance")
        return F.when(
            neighbour.isNotNull(),
            F.struct(distance, neighbour[label_col].alias(label_col)),
        )

    nearest_label = F.least(
        score_neighbour(F.col("_below")), score_neighbour(F.col("_above"))
    )[label_col]
    matched_df = neighbours_df.filter("_is_probe").select(
        *match_cols, F.coalesce(label_col, nearest_label).alias(label_col)
    )
    return drop_null_rows(matched_df, [label_col])


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``ordinal``. No task holds more than ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("ordinal", row_number)
