"""Approximate medians using compact sketches that can be persisted and merged incrementally.

Uses KLL sketches (Karnin et al., 2016). Their rank error bound does not depend on how the rows
were batched or in which order the batches were merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.lookup import drop_null_rows

# Keeps a sketch under 64 KiB. Results are exact up to this many values, and beyond that within
# 0.15% of the true rank with 99% confidence.
SKETCH_SIZE = 2048

_IS_OVERALL, _SKETCH = "is_overall", "sketch"


@dataclass(frozen=True)
class MedianSketches:
    """Per-group and overall sketches, with an exact count for each source."""

    rows: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, keys: Sequence[str], count: str = "n"
    ) -> MedianSketches:
        """Build sketches of a column's non-null values. ``count`` names the count column.

        Each task shuffles one sketch per group, regardless of group size. Values with a null key
        contribute only to the overall sketch.
        """
        has_group = F.least(F.lit(bool(keys)), F.lit(True), *map(F.isnotnull, keys))
        grouping_levels = F.array_compact(
            F.array(F.lit(True), F.when(has_group, False))
        )
        exploded_df = drop_null_rows(df, [column]).withColumn(
            _IS_OVERALL, F.explode(grouping_levels)
        )
        group_cols = (
            F.when(~F.col(_IS_OVERALL), F.col(key)).alias(key) for key in keys
        )
        sketch = F.kll_sketch_agg_double(
            F.col(column).cast("double"), SKETCH_SIZE
        ).alias(_SKETCH)
        sketches_df = exploded_df.groupBy(*group_cols, _IS_OVERALL).agg(
            sketch, F.count("*").alias(count)
        )
        return cls(sketches_df, tuple(keys))

    @property
    def counts(self) -> list[str]:
        return self.rows.drop(*self.keys, _IS_OVERALL, _SKETCH).columns

    def merge(self, other: MedianSketches) -> MedianSketches:
        combined = replace(
            self, rows=self.rows.unionByName(other.rows, allowMissingColumns=True)
        )
        sketch = F.kll_merge_agg_double(_SKETCH, SKETCH_SIZE).alias(_SKETCH)
        totals = (
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in combined.counts
        )
        return replace(
            self,
            rows=combined.rows.groupBy(*self.keys, _IS_OVERALL).agg(sketch, *totals),
        )

    def medians(self, overall: bool = False) -> DataFrame:
        """Return ``median`` and counts per non-empty group, or across all values if ``overall``."""
        median = F.kll_sketch_get_quantile_double(_SKETCH, F.lit(0.5)).alias("median")
        sketches_df = self.rows.filter(F.col(_IS_OVERALL) == overall)
        return sketches_df.select(*(() if overall else self.keys), median, *self.counts)
