"""Out-of-fold target encoding to prevent target leakage."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.literals import array_literal
from rentloom.functions.numeric import safe_divide
from rentloom.operators.encoding import (
    GROUP,
    MEAN,
    RATE,
    sum_totals,
    compute_target_totals,
)
from rentloom.operators.lookup import Lookup
from rentloom.sources.scratch import checkpoint

_FOLD, _RECIPIENT = "_fold", "_recipient"


@dataclass(frozen=True)
class CrossFitEncoder:
    """Like ``TargetEncoder``, but computes each row's means from the other folds only.

    Every list has one entry per fold, plus a final entry computed from all training rows for rows
    without a fold. Out-of-fold totals are summed from the other folds instead of subtracting the
    row's own fold from the overall total, so its target cannot leak even through rounding error.
    """

    column: str
    pool: str
    n_folds: int
    groups: Lookup
    pooled: dict[str, list[float | None]]
    overall: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        target: str,
        size: str,
        fold: Column,
        n_folds: int,
        min_count: int,
        pool: str,
    ) -> CrossFitEncoder:
        """Fit in one pass. ``fold`` is zero-based, and pooling uses counts across all folds."""
        if n_folds < 2:
            raise ValueError("cross-fitting needs at least two folds")
        totals_df = compute_target_totals(
            df.withColumn(_FOLD, fold), column, target, size, within=[_FOLD]
        )
        is_frequent = F.sum("n").over(Window.partitionBy(column)) >= min_count
        other_folds = F.array_remove(
            F.sequence(F.lit(0), F.lit(n_folds)), F.col(_FOLD).cast("int")
        )
        group = F.coalesce(F.when(is_frequent, F.col(column)), F.lit(pool))
        exploded_df = totals_df.withColumn(GROUP, group).withColumn(
            _RECIPIENT, F.explode(other_folds)
        )
        out_of_fold_df = checkpoint(sum_totals(exploded_df, GROUP, _RECIPIENT))

        def build_fold_array(value: Column, name: str) -> Column:
            entries = (
                F.max(F.when(F.col(_RECIPIENT) == i, value)) for i in range(n_folds + 1)
            )
            return F.array(*entries).alias(name)

        means, rates = (build_fold_array(F.col(name), name) for name in (MEAN, RATE))
        overall_rates = build_fold_array(
            safe_divide(MEAN, safe_divide("size_sum", "n_sizes")), RATE
        )
        return cls(
            column,
            pool,
            n_folds,
            Lookup.of(
                out_of_fold_df.groupBy(F.col(GROUP).alias(column)).agg(means, rates),
                [column],
            ),
            out_of_fold_df.filter(F.col(GROUP) == pool)
            .agg(means, rates)
            .first()
            .asDict(),
            sum_totals(out_of_fold_df, _RECIPIENT)
            .agg(means, overall_rates)
            .first()
            .asDict(),
        )

    def apply(
        self,
        df: DataFrame,
        fold: Column,
        group_column: str,
        mean_column: str,
        rate_column: str,
    ) -> DataFrame:
        """Add columns for each row's group and its out-of-fold mean target and mean rate.

        A missing mean falls back to the overall out-of-fold mean target. A missing rate falls back
        to that mean divided by the overall out-of-fold mean size.
        """
        entry = F.struct(F.col(self.column).alias(GROUP), MEAN, RATE).alias("_encoding")
        encoding = F.col("_encoding")
        fold_index = F.coalesce(fold.cast("int"), F.lit(self.n_folds))

        def get_encoded_value(field: str) -> Column:
            group_values = F.coalesce(
                encoding[field], array_literal(self.pooled[field], "double")
            )
            overall_values = array_literal(self.overall[field], "double")
            return F.coalesce(
                F.get(group_values, fold_index), F.get(overall_values, fold_index)
            )

        columns = {
            group_column: F.coalesce(encoding[GROUP], F.lit(self.pool)),
            mean_column: get_encoded_value(MEAN),
            rate_column: get_encoded_value(RATE),
        }
        lookup = replace(self.groups, rows=self.groups.rows.select(self.column, entry))
        return lookup.attach(df).withColumns(columns).drop("_encoding")
