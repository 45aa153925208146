"""Significance tests and correlations computed from a few aggregates per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.distributions import student_two_sided_p
from rentloom.operators.lookup import drop_null_rows
from rentloom.operators.profiling import aggregate_each

SIGNIFICANCE_LEVEL = 0.05


def missingness_ttest(
    df: DataFrame, column: str, value_cols: Sequence[str]
) -> DataFrame:
    """Test whether each value column's mean differs between rows with null and non-null ``column``.

    ``t`` is Student's pooled-variance statistic, present minus missing, and ``p`` is two-sided.
    Both are null if either group has fewer than two values or both groups have zero variance.
    """
    metrics = {}
    for name in value_cols:
        value_if_present = F.when(F.isnotnull(column), F.col(name))
        value_if_missing = F.when(F.isnull(column), F.col(name))
        metrics[name] = {
            "n_present": F.count(value_if_present),
            "n_missing": F.count(value_if_missing),
            "mean_present": F.avg(value_if_present),
            "mean_missing": F.avg(value_if_missing),
            "_scatter": _scatter(value_if_present) + _scatter(value_if_missing),
        }

    n_present = F.col("n_present")
    n_missing = F.col("n_missing")
    within_sum_sq = F.col("_scatter")
    degrees_of_freedom = n_present + n_missing - 2
    standard_error = F.sqrt(
        within_sum_sq / degrees_of_freedom * (1 / n_present + 1 / n_missing)
    )
    t = F.try_divide(F.col("mean_present") - F.col("mean_missing"), standard_error)
    return (
        aggregate_each(df, "column_name", metrics)
        .withColumn(
            "t", F.when((n_present >= 2) & (n_missing >= 2) & (within_sum_sq > 0), t)
        )
        .withColumn("p", student_two_sided_p(F.col("t"), degrees_of_freedom))
        .withColumn("significant", F.col("p") < SIGNIFICANCE_LEVEL)
        .drop("_scatter")
    )


def correlations(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Return each feature's Pearson ``r`` with the target over the ``n`` pairwise non-null rows.

    ``r`` is null if either column is constant, where Spark's ``corr`` would raise an error.
    """
    metrics = {}
    for name in features:
        x = F.when(F.isnotnull(target), F.col(name))
        y = F.when(F.isnotnull(name), F.col(target))
        denominator = F.sqrt(_scatter(x) * _scatter(y))
        metrics[name] = {
            "n": F.count(x),
            "r": F.try_divide(F.regr_sxy(y, x), denominator),
        }
    return aggregate_each(df, "feature", metrics)


def category_correlations(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Return Pearson ``r`` between the target and each category's 0/1 indicator.

    The correlation is derived from the category's row count and target sum, so no one-hot columns
    are built, regardless of cardinality.
    """
    non_null_df = drop_null_rows(df, [target])
    n, mean, total_sum_sq = _compute_moments(non_null_df, target)
    categories_df = non_null_df.unpivot(target, list(columns), "by_column", "category")
    category_size = F.count("*").cast("double")
    indicator_sum_sq = F.try_divide(category_size * (n - category_size), F.lit(n))
    r = F.try_divide(
        F.sum(target) - category_size * mean, F.sqrt(indicator_sum_sq * total_sum_sq)
    )
    return (
        drop_null_rows(categories_df, ["category"])
        .groupBy("by_column", "category")
        .agg(r.alias("r"))
    )


def correlation_ratio(df: DataFrame, target: str, column: str) -> DataFrame:
    """Return one row with Pearson ``r`` between the target and its per-category mean.

    This equals the square root of between-category variance over total variance, so the means need
    not be joined back to the rows. ``n`` and ``n_categories`` count the rows and categories used.
    """
    non_null_df = drop_null_rows(df, [column, target])
    _, mean, total_sum_sq = _compute_moments(non_null_df, target)
    means_df = non_null_df.groupBy(column).agg(
        F.count("*").alias("_size"), F.avg(target).alias("_mean")
    )
    between_sum_sq = F.sum(F.col("_size") * (F.col("_mean") - mean) ** 2)
    r = F.least(F.sqrt(F.try_divide(between_sum_sq, F.lit(total_sum_sq))), F.lit(1.0))
    return means_df.agg(
        F.coalesce(F.sum("_size"), F.lit(0)).alias("n"),
        F.count("*").alias("n_categories"),
        F.when((F.min("_mean") < F.max("_mean")) & F.lit(total_sum_sq > 0), r).alias(
            "r"
        ),
    )


def _scatter(value: Column) -> Column:
    """Sum the squared deviations from the mean. A constant gives exactly 0, despite rounding."""
    return F.when(
        F.min(value) < F.max(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)


def _compute_moments(df: DataFrame, column: str) -> tuple[int, float, float]:
    n, mean, total_sum_sq = df.agg(
        F.count(column), F.avg(column), _scatter(F.col(column))
    ).first()
    return n, mean or 0.0, total_sum_sq
