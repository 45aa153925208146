"""Data-quality reports on the raw listings: column profiles, null rates and missingness tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.numeric import percent
from rentloom.operators import profiling
from rentloom.operators.ordered import top_k
from rentloom.operators.statistics import missingness_ttest
from rentloom.schema import LISTING_COLUMNS, TEXT_COLUMNS
from rentloom.sources.tables import (
    LISTING_KEY,
    Source,
    count_per_split,
    is_train,
    open_tables,
    union_splits,
)

# Columns whose missing values are flagged for manual review.
REVIEWED_COLUMNS = (
    "availability",
    "other_features",
    "energy_efficiency_class",
    "floor",
)

# 2 ** 14 registers give a distinct count a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_columns(spark: SparkSession, data: Source) -> DataFrame:
    """Return each column's data type, row count and null count, per split."""
    tables = open_tables(spark, data)
    return union_splits(
        profiling.profile_table(tables.train), profiling.profile_table(tables.test)
    )


def missing_percent_compare(spark: SparkSession, data: Source) -> DataFrame:
    """Compare the train and test null percentages of each column that has missing values."""
    return missing_percentages(profile_columns(spark, data))


def missing_percentages(profile: DataFrame) -> DataFrame:
    missing_pct = percent("n_missing", "n_rows")
    return (
        profile.filter(F.col("n_missing") > 0)
        .groupBy("column_name")
        .agg(
            F.max(F.when(is_train(), missing_pct)).alias("train_pct"),
            F.max(F.when(~is_train(), missing_pct)).alias("test_pct"),
        )
    )


def missing_availability_by_category(spark: SparkSession, data: Source) -> DataFrame:
    """Return the test split's ``availability`` null rate by category, for every text column."""
    test = open_tables(spark, data).test
    return profiling.missing_rate_by_category(test, "availability", TEXT_COLUMNS)


def missingness_rent_ttest(spark: SparkSession, data: Source) -> DataFrame:
    """Test whether training rents differ between listings with and without availability."""
    train = open_tables(spark, data).train
    return missingness_ttest(train, "availability", ["y"]).drop("column_name")


def missingness_ttest_sweep(spark: SparkSession, data: Source) -> DataFrame:
    """Test every numeric column of the test split for an association with missing availability."""
    test = open_tables(spark, data).test
    return missingness_ttest(
        test, "availability", profiling.get_columns_by_kind(test, "numeric")
    )


def describe_numeric_columns(spark: SparkSession, data: Source) -> DataFrame:
    """Return each numeric column's count, mean, stddev, min, max and exact quartiles, per split."""

    def unpivot_numeric(listings: DataFrame) -> DataFrame:
        columns = profiling.get_columns_by_kind(listings, "numeric")
        # Add one null row per column so that an empty table's columns still appear in the report.
        null_rows = spark.range(1).select(
            F.explode(F.lit(columns)).alias("column_name")
        )
        unpivoted = listings.unpivot([], columns, "column_name", "number")
        return unpivoted.unionByName(null_rows, allowMissingColumns=True)

    tables = open_tables(spark, data)
    unpivoted = union_splits(
        unpivot_numeric(tables.train), unpivot_numeric(tables.test)
    )
    return profiling.describe(unpivoted, ["split", "column_name"], "number")


def category_domains(spark: SparkSession, data: Source) -> DataFrame:
    """Count the train and test rows for each value of every text column, including null."""
    listings = open_tables(spark, data).listings
    unpivoted = listings.unpivot("split", TEXT_COLUMNS, "column_name", "category")
    return count_per_split(unpivoted, "column_name", "category")


def distinct_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Return the exact distinct count of each text column, per split."""
    tables = open_tables(spark, data)
    return union_splits(
        profiling.count_distinct_values(tables.train, TEXT_COLUMNS),
        profiling.count_distinct_values(tables.test, TEXT_COLUMNS),
    )


def approx_distinct_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate each text column's distinct count per split and for 'all', without shuffling text.

    Each table is scanned once into HyperLogLog sketches, which are merged for the overall estimate.
    """
    aggregations = {
        name: {
            "n_values": F.count(name),
            # Hash the values first because the sketch ignores empty strings.
            "sketch": F.hll_sketch_agg(
                F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_LG_CONFIG_K
            ),
        }
        for name in TEXT_COLUMNS
    }
    tables = open_tables(spark, data)
    sketches = union_splits(
        profiling.aggregate_each(tables.train, "column_name", aggregations),
        profiling.aggregate_each(tables.test, "column_name", aggregations),
    )
    return (
        sketches.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def listings_with_gaps(spark: SparkSession, data: Source) -> DataFrame:
    """Return listings with nulls in ``REVIEWED_COLUMNS``, once for each ``missing_column``."""
    null_checks = {name: F.isnull(name) for name in REVIEWED_COLUMNS}
    listings = profiling.audit_rules(
        open_tables(spark, data).listings, null_checks, "missing_column"
    )
    return listings.select(*LISTING_KEY, "missing_column", "y", *LISTING_COLUMNS)


def preview_listings(spark: SparkSession, data: Source, n: int = 5) -> DataFrame:
    """Return the first ``n`` listings of each split by ``listing_id``."""
    tables = open_tables(spark, data)
    preview = union_splits(
        top_k(tables.train, n, "listing_id"), top_k(tables.test, n, "listing_id")
    )
    return preview.select(*LISTING_KEY, "ordinal", "y", *LISTING_COLUMNS)
