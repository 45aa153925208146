"""Impute missing values using statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.aggregates import (
    group_summary,
    group_mode_from_counts,
    roll_up_counts,
    value_counts,
)
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.ordered import nearest_value_join
from rentloom.operators.sketches import MedianSketches
from rentloom.parallel import map_concurrently, run_concurrently
from rentloom.sources.scratch import checkpoint

FILL = "fill"


@dataclass(frozen=True)
class Imputer:
    """Imputes nulls from the first level with a matching entry, leaving other values unchanged.

    Each level is a lookup with the imputed value in its ``fill`` column. Rows with no match at
    any level get ``fallback``.
    """

    column: str
    levels: Mapping[str, Lookup]
    fallback: float | str | None
    fallback_name: str = "overall"

    def or_else(self, fallback: float | str | None) -> Imputer:
        return replace(self, fallback=fallback)

    def entries(self, level_name: str) -> Lookup:
        """Return the lookup :meth:`apply` joins for a level, unless the caller already joined it."""
        level = self.levels[level_name]
        # The struct distinguishes a matched entry with a null value from no match.
        entry = F.struct(FILL).alias(self._entry_column(level_name))
        return replace(level, rows=level.rows.select(*level.keys, entry))

    def apply(
        self,
        df: DataFrame,
        source_column: str | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Impute nulls in the rows that satisfy ``where``.

        ``source_column``, if given, records the source: 'own', a level name or ``fallback_name``.
        """
        original = F.col(self.column)
        keep_original = original.isNotNull() | ~F.lit(where)
        value = F.when(keep_original, original)
        source = F.when(keep_original, "own")
        for level_name in self.levels:
            df = self.entries(level_name).ensure_attached(df)
            entry = F.col(self._entry_column(level_name))
            value = value.when(entry.isNotNull(), entry[FILL])
            source = source.when(entry.isNotNull(), level_name)

        columns = {self.column: value.otherwise(self.fallback)}
        if source_column is not None:
            columns[source_column] = source.otherwise(self.fallback_name)
        return df.withColumns(columns).drop(*map(self._entry_column, self.levels))

    def _entry_column(self, level_name: str) -> str:
        return f"_{self.column}_by_{level_name}"


def fit_hierarchical_mean(
    df: DataFrame, column: str, levels: Sequence[str], default: float
) -> Imputer:
    """Fit an imputer that tries the group mean for each of ``levels`` in order, then ``default``."""

    def build_mean_lookup(key: str) -> Lookup:
        non_null_df = drop_null_rows(df, [key, column])
        return Lookup.of(non_null_df.groupBy(key).agg(F.avg(column).alias(FILL)), [key])

    lookups = map_concurrently(df.sparkSession, build_mean_lookup, levels)
    return Imputer(column, dict(zip(levels, lookups)), default, "default")


def fit_group_mode(
    df: DataFrame, column: str, keys: Sequence[str], keep_empty_groups: bool = False
) -> Imputer:
    """Fit an imputer that uses the group mode, falling back to the overall mode.

    With ``keep_empty_groups``, groups whose training values were all null are not imputed.
    """
    counts_df = checkpoint(value_counts(df, *keys, column))
    observed_df = drop_null_rows(
        counts_df, keys if keep_empty_groups else [*keys, column]
    )
    modes_df = group_mode_from_counts(observed_df, keys, column).withColumnRenamed(
        column, FILL
    )
    group_lookup, overall_mode = run_concurrently(
        df.sparkSession,
        lambda: Lookup.of(modes_df, keys),
        lambda: group_mode_from_counts(
            roll_up_counts(counts_df, column), [], column
        ).first()[column],
    )
    return Imputer(column, {"group": group_lookup}, overall_mode)


def build_imputer_from_sketches(sketches: MedianSketches, column: str) -> Imputer:
    """Build an imputer that uses the approximate group median, falling back to the overall one.

    Materialize the sketches before calling this.
    """
    overall_row = sketches.medians(overall=True).first()
    levels = {}
    if sketches.keys:
        medians_df = sketches.medians().select(
            *sketches.keys, F.col("median").alias(FILL)
        )
        levels["group"] = Lookup.of(medians_df, sketches.keys)
    return Imputer(column, levels, overall_row and overall_row["median"])


def fit_overall_median(
    df: DataFrame, column: str, approximate: bool = False
) -> Imputer:
    """Fit an imputer that uses the overall median, which is exact unless ``approximate`` is set."""
    if approximate:
        return fit_group_median(df, column, [], approximate)
    return Imputer(column, {}, group_summary(df, [], column).first()["median"])


def fit_group_median(
    df: DataFrame, column: str, keys: Sequence[str], approximate: bool = False
) -> Imputer:
    """Fit an imputer that uses the group median, falling back to the overall median.

    Medians are exact by default. ``approximate`` uses a single pass that shuffles only sketches.
    """
    if approximate:
        sketches = MedianSketches.of(df, column, keys)
        return build_imputer_from_sketches(
            replace(sketches, rows=checkpoint(sketches.rows)), column
        )

    def build_median_lookup() -> Lookup:
        summary_df = group_summary(drop_null_rows(df, [*keys, column]), keys, column)
        return Lookup.of(summary_df.select(*keys, F.col("median").alias(FILL)), keys)

    group_lookup, overall_imputer = run_concurrently(
        df.sparkSession, build_median_lookup, lambda: fit_overall_median(df, column)
    )
    return replace(overall_imputer, levels={"group": group_lookup})


def fit_nearest_median(
    df: DataFrame, column: str, keys: Sequence[str], target: str
) -> Imputer:
    """Fit an imputer that picks the category whose in-group median ``target`` is nearest the row's.

    The lookup covers only the missing values in ``df``, so it must not be reused on other data.
    There is no fallback for rows without a target or a median.
    """
    category_keys = [*keys, column]
    medians_df = group_summary(
        drop_null_rows(df, [*category_keys, target]), category_keys, target
    )
    candidates_df = medians_df.select(
        *keys, F.col("median").alias(target), F.col(column).alias(FILL)
    )
    nearest_df = nearest_value_join(
        df.filter(F.isnull(column)), candidates_df, keys, target, FILL
    )
    return Imputer(column, {"nearest": Lookup.of(nearest_df, [*keys, target])}, None)
