"""Exact medians, quantiles and modes that stay distributed under heavy group skew.

Spark's ``median`` and ``mode`` buffer all the distinct values of a group in one task's memory.
These functions pre-aggregate to row counts per group and value, and work from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def roll_up_counts(counts_df: DataFrame, *columns: str) -> DataFrame:
    """Roll up :func:`value_counts` output to a subset of its grouping columns."""
    return counts_df.groupBy(*columns).agg(F.sum("n").alias("n"))


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute ``n_rows`` per group, plus ``n_values``, ``mean`` and quantiles of non-null values.

    Quantiles are exact and interpolate linearly between neighbouring values.
    """
    return summarize_counts(value_counts(df, *keys, column), keys, column, quantiles)


def summarize_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute :func:`group_summary` from pre-aggregated :func:`value_counts` output."""
    value = F.col(column)
    weight = F.when(value.isNotNull(), F.col("n"))
    ranked_df = with_running_aggregates(
        counts_df,
        keys,
        [column],
        _first_rank=RunningAggregate.total(weight, PRECEDING_FRAME),
        _n_values=RunningAggregate.total(weight, UNBOUNDED_FRAME),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_first_rank") <= rank, value))

    def compute_quantile(probability: float) -> Column:
        rank = (F.col("_n_values") - 1) * probability
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        fraction = F.max(rank % 1)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return ranked_df.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("n_values"),
        (F.sum(value.cast("double") * weight) / F.sum(weight)).alias("mean"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's non-null mode, the smallest on ties, or null if all values are null."""
    return group_mode_from_counts(value_counts(df, *keys, column), keys, column)


def group_mode_from_counts(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute :func:`group_mode` from pre-aggregated :func:`value_counts` output."""
    sort_key = F.when(
        F.isnotnull(column), F.struct((-F.col("n")).alias("rank"), column)
    )
    return counts_df.groupBy(*keys).agg(F.min(sort_key)[column].alias(column))
