"""Target encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.literals import array_literal, ordinal_encode
from rentloom.functions.numeric import safe_divide
from rentloom.limits import MAX_COLUMNS
from rentloom.operators.aggregates import value_counts
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.sizing import checkpoint_and_measure

GROUP, MEAN, RATE = "group", "mean", "rate"
VALUE = "_value"

_TOTAL_COLUMNS = (
    "n",
    "target_sum",
    "n_targets",
    "size_sum",
    "n_sizes",
    "rate_sum",
    "n_rates",
)


def fit_target_means(
    df: DataFrame, column: str, target: str, mean_column: str, count_column: str
) -> Lookup:
    """Build a lookup of each category's unsmoothed mean target and non-null target count."""
    non_null_df = drop_null_rows(df, [column, target])
    means_df = non_null_df.groupBy(column).agg(
        F.avg(target).alias(mean_column), F.count("*").alias(count_column)
    )
    return Lookup.of(means_df, [column])


def compute_target_totals(
    df: DataFrame, column: str, target: str, size: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the sums and counts for each category's means, additive across batches and pools."""
    rate = safe_divide(target, size)
    totals = [F.count("*")]
    for value in (target, size, rate):
        totals += [F.sum(value), F.count(value)]
    agg_exprs = (total.alias(name) for total, name in zip(totals, _TOTAL_COLUMNS))
    return df.groupBy(column, *within).agg(*agg_exprs)


def sum_totals(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum :func:`compute_target_totals` output and derive the ``mean`` target and mean ``rate``."""
    sums_df = totals_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return sums_df.withColumns(
        {
            MEAN: safe_divide("target_sum", "n_targets"),
            RATE: safe_divide("rate_sum", "n_rates"),
        }
    )


def pool_rare_categories(
    totals_df: DataFrame, column: str, min_count: int, pool: str
) -> DataFrame:
    """Merge nulls and categories with fewer than ``min_count`` rows into the category ``pool``.

    Returns the :func:`compute_target_totals` columns per ``group``, with the ``mean`` target and
    the mean ``rate`` (target divided by size).
    """
    frequent_category = F.when(F.col("n") >= min_count, F.col(column))
    return sum_totals(
        totals_df, F.coalesce(frequent_category, F.lit(pool)).alias(GROUP)
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category by its mean target and mean target per size, pooling rare categories."""

    column: str
    pool: str
    groups: Lookup
    pool_mean: float | None
    pool_rate: float | None
    mean_target: float | None
    mean_size: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        target: str,
        size: str,
        min_count: int,
        pool: str,
    ) -> TargetEncoder:
        pooled_df = pool_rare_categories(
            compute_target_totals(df, column, target, size), column, min_count, pool
        )
        totals = Lookup.of(pooled_df.withColumnRenamed(GROUP, column), [column])
        is_pool = F.col(column) == pool
        fallback_stats = totals.rows.agg(
            F.max(F.when(is_pool, F.col(MEAN))),
            F.max(F.when(is_pool, F.col(RATE))),
            safe_divide(F.sum("target_sum"), F.sum("n_targets")),
            safe_divide(F.sum("size_sum"), F.sum("n_sizes")),
        ).first()
        groups = replace(totals, rows=totals.rows.select(column, MEAN, RATE))
        return cls(column, pool, groups, *fallback_stats)

    @property
    def entries(self) -> Lookup:
        """The encoding lookup that :meth:`apply` joins, unless the caller already joined it."""
        entry = F.struct(F.col(self.column).alias(GROUP), MEAN, RATE).alias("_encoding")
        return replace(self.groups, rows=self.groups.rows.select(self.column, entry))

    def apply(
        self,
        df: DataFrame,
        group_column: str,
        mean_column: str,
        rate_column: str,
        fill_gaps: Column | bool = True,
    ) -> DataFrame:
        """Add columns for each row's group and that group's mean target and mean rate.

        Where ``fill_gaps`` is true, a missing mean falls back to the overall mean target, and a
        missing rate to the overall mean target divided by the overall mean size.
        """
        encoding = F.col("_encoding")
        has_rate = self.mean_target is not None and self.mean_size
        overall_rate = self.mean_target / self.mean_size if has_rate else None

        def get_encoded_value(
            field: str, pooled: float | None, overall: float | None
        ) -> Column:
            group_value = F.when(encoding.isNotNull(), encoding[field]).otherwise(
                pooled
            )
            return F.coalesce(group_value, F.when(F.lit(fill_gaps), overall))

        columns = {
            group_column: F.coalesce(encoding[GROUP], F.lit(self.pool)),
            mean_column: get_encoded_value(MEAN, self.pool_mean, self.mean_target),
            rate_column: get_encoded_value(RATE, self.pool_rate, overall_rate),
        }
        return self.entries.ensure_attached(df).withColumns(columns).drop("_encoding")


@dataclass(frozen=True)
class Vocabulary:
    """Values that meet a minimum frequency in the training data, with row counts in ``n``."""

    counts: Lookup
    size: int

    @classmethod
    def fit(cls, df: DataFrame, value: Column, min_count: int = 1) -> Vocabulary:
        """Fit on ``value``, which may be an ``explode`` of each row's distinct tokens."""
        counts_df = value_counts(
            drop_null_rows(df.select(value.alias(VALUE)), [VALUE]), VALUE
        )
        frequent = checkpoint_and_measure(counts_df.filter(F.col("n") >= min_count))
        return cls(Lookup(frequent.rows, (VALUE,), frequent.n_bytes), frequent.n_rows)

    @property
    def fits_columns(self) -> bool:
        return self.size <= MAX_COLUMNS.of(self.counts.rows.sparkSession)

    @cached_property
    def by_frequency(self) -> list[str]:
        """The values in indicator column order: by descending frequency, then by code point."""
        if not self.fits_columns:
            message = f"a column for each of {self.size} values is slow; raise the minimum count"
            warnings.warn(message, stacklevel=2)
        rows = self.counts.rows.collect()
        return [row[VALUE] for row in sorted(rows, key=lambda r: (-r["n"], r[VALUE]))]

    def known_value(self, df: DataFrame, column: str) -> DataFrame:
        """Replace out-of-vocabulary values with null."""
        value = F.col(column)
        if self.fits_columns:
            return df.withColumn(column, F.when(value.isin(self.by_frequency), value))
        return self._mark_known(df.withColumn(VALUE, value), column).drop(VALUE)

    def known_tokens(
        self, df: DataFrame, column: str, row_key: Sequence[str]
    ) -> DataFrame:
        """Remove out-of-vocabulary tokens from an array and sort the rest by code point.

        A vocabulary too large to inline in the query plan is joined to the exploded tokens
        instead. They are then grouped by ``row_key``, which must uniquely identify each row.
        """
        if self.fits_columns:
            valid_tokens = F.filter(column, lambda token: token.isin(self.by_frequency))
            return df.withColumn(column, F.sort_array(valid_tokens))
        tokens_df = df.select(*row_key, F.explode_outer(column).alias(VALUE))
        grouped_df = (
            self._mark_known(tokens_df, column)
            .groupBy(*row_key)
            .agg(F.sort_array(F.collect_list(column)).alias(column))
        )
        return df.drop(column).join(grouped_df, list(row_key))

    def _mark_known(self, df: DataFrame, column: str) -> DataFrame:
        entries_df = self.counts.rows.select(VALUE, F.col(VALUE).alias(column))
        return replace(self.counts, rows=entries_df).attach(df.drop(column))


def one_hot(value: Column | str, categories: Sequence[str]) -> Column:
    """One-hot encode ``value`` as an array with a 0/1 flag per category, using exact matching."""
    flags = F.transform(
        array_literal(categories, "string"), lambda c: F.equal_null(value, c)
    )
    return flags.cast("array<int>")


def with_indicators(
    df: DataFrame, tokens: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Add a 0/1 indicator column, named ``columns[token]``, for each token in ``columns``.

    A row's tokens are packed into bitmasks, and each column reads one bit. Searching the array
    once per column instead would be five times slower, and would bloat the generated code.
    """
    if not columns:
        return df
    positions = {token: position for position, token in enumerate(columns)}
    # Build one expression per mask, because Spark cannot pass nested lambdas to a Python UDF.
    masks = (
        f"aggregate(_positions, 0L, (mask, at) -> mask | if(at div 64 = {word}, 1L << at, 0L))"
        for word in range((len(columns) + 63) // 64)
    )
    flags = (
        f"CAST(getbit(get(_masks, {position // 64}), {position % 64}) AS int) AS `{name}`"
        for position, name in enumerate(columns.values())
    )
    return (
        df.withColumn(
            "_positions", F.transform(tokens, lambda t: ordinal_encode(t, positions))
        )
        .withColumn("_masks", F.array(*map(F.expr, masks)))
        .selectExpr("*", *flags)
        .drop("_positions", "_masks")
    )
