"""Column profiling: types, null counts, cardinality, summary statistics and rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from rentloom.functions.numeric import percent
from rentloom.operators.aggregates import QUARTILES, group_summary
from rentloom.operators.lookup import drop_null_rows


def classify_column(field: StructField) -> str:
    """Return 'text', 'numeric', 'id' (a numeric column whose name ends in ``_id``) or 'other'."""
    if isinstance(field.dataType, NumericType):
        return "id" if field.name.endswith("_id") else "numeric"
    return "text" if isinstance(field.dataType, StringType) else "other"


def get_columns_by_kind(df: DataFrame, kind: str) -> list[str]:
    return [field.name for field in df.schema if classify_column(field) == kind]


def aggregate_each(
    df: DataFrame,
    label_col: str,
    metrics: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute sets of aggregates that share a schema in one pass, with a row per group and set.

    ``label_col`` holds the set's name. Only the aggregated result is unpivoted, not the input.
    """
    metric_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(expr.alias(alias) for alias, expr in agg_exprs.items()),
        )
        for name, agg_exprs in metrics.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*metric_structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, kind, row count and null count."""
    metrics = {
        field.name: {
            "ordinal": F.lit(position),
            "data_type": F.lit(field.dataType.simpleString()),
            "kind": F.lit(classify_column(field)),
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(field.name)),
        }
        for position, field in enumerate(df.schema, start=1)
    }
    return aggregate_each(df, "column_name", metrics)


def missing_rate_by_category(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return the null rate of ``column`` per value of each ``by`` column, omitting zero rates."""
    categories_df = df.select(F.isnull(column).alias("_is_missing"), *by).unpivot(
        "_is_missing", list(by), "by_column", "category"
    )
    return (
        drop_null_rows(categories_df, ["category"])
        .groupBy("by_column", "category")
        .agg(F.count("*").alias("n_rows"), F.count_if("_is_missing").alias("n_missing"))
        .filter(F.col("n_missing") > 0)
        .withColumn("missing_pct", percent("n_missing", "n_rows"))
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, both excluding and including null."""
    distinct_df = df.unpivot([], list(columns), "_column", "_value").distinct()
    metrics = {}
    for name in columns:
        in_column = F.col("_column") == name
        metrics[name] = {
            "n_distinct": F.count_if(in_column & F.isnotnull("_value")),
            "n_distinct_with_null": F.count_if(in_column),
        }
    return aggregate_each(distinct_df, "column_name", metrics)


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per group."""
    quantiles = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}
    group_key = F.struct(*keys).alias("_group")
    stddev_df = (
        df.groupBy(*keys)
        .agg(F.stddev_samp(column).alias("stddev"))
        .select(group_key, "stddev")
    )
    return (
        group_summary(df, keys, column, quantiles)
        .select("*", group_key)
        .join(stddev_df, "_group")
        .select(*keys, F.col("n_values").alias("n"), "mean", "stddev", *quantiles)
    )


def audit_rules(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and matching rule, with the rule name in ``label_col``."""
    matched_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return drop_null_rows(
        df.withColumn(label_col, F.explode(matched_rules)), [label_col]
    )
