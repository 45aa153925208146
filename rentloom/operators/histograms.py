"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.aggregates import value_counts
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.sources.scratch import checkpoint

_ALL = "_all"


def histogram(
    df: DataFrame, column: str, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values in equal-width bins, returning ``bin``, ``lo``, ``hi`` and ``n``.

    Each non-null group of ``by`` is binned over its own min-max range, with the maximum in the
    last bin. A zero-width range is widened by 0.5 on each side. Empty bins are included.
    """
    group_keys = [*by, _ALL]
    value = F.col(column)
    values_df = drop_null_rows(df, [*by, column]).select(
        *by, value.cast("double"), F.lit(0).alias(_ALL)
    )
    # The range and the bins both come from these counts, so the input is read and parsed once.
    counts_df = checkpoint(value_counts(values_df, *group_keys, column))

    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = (F.min(value) - margin).alias("_from"), (F.max(value) + margin).alias(
        "_to"
    )
    ranges = Lookup.of(counts_df.groupBy(*group_keys).agg(*bounds), group_keys)

    start = F.col("_from")
    width = F.col("_to") - F.col("_from")
    bin_index = F.least(
        F.floor(F.try_divide((value - start) * n_bins, width)), F.lit(n_bins - 1)
    )
    binned_df = (
        ranges.attach(counts_df).withColumn("bin", bin_index.cast("int")).drop(column)
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    zero_counts_df = ranges.rows.select("*", all_bins, F.lit(0).alias("n"))

    return (
        binned_df.unionByName(zero_counts_df)
        .groupBy(*by, "_from", "_to", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            *by,
            "bin",
            (start + width * F.col("bin") / n_bins).alias("lo"),
            (start + width * (F.col("bin") + 1) / n_bins).alias("hi"),
            "n",
        )
    )
