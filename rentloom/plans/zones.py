"""Target-encode zones (neighbourhoods) using the rents of the training listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.numeric import safe_multiply
from rentloom.operators.cross_fitting import CrossFitEncoder
from rentloom.operators.encoding import TargetEncoder, fit_target_means
from rentloom.operators.lookup import drop_null_rows
from rentloom.operators.statistics import correlation_ratio
from rentloom.sources.tables import (
    LISTING_KEY,
    Source,
    count_per_split,
    is_train,
    open_tables,
)

# Zones with fewer training listings than this map to RARE_ZONE_GROUP, as do unseen and null zones.
MIN_ZONE_LISTINGS = 5
RARE_ZONE_GROUP = "zone_other"


def fit_zones(train: DataFrame) -> TargetEncoder:
    return TargetEncoder.fit(
        train, "zone", "y", "square_meters", MIN_ZONE_LISTINGS, RARE_ZONE_GROUP
    )


def with_zone_encodings(
    listings: DataFrame, encoder: TargetEncoder, is_training: Column | bool
) -> DataFrame:
    """Add ``zone_group``, its mean rent and its mean rent per square metre.

    For non-training rows, a missing group mean falls back to the global mean.
    """
    return encoder.apply(
        listings,
        "zone_group",
        "zone_encoded",
        "zone_rent_per_sqm",
        fill_gaps=~F.lit(is_training),
    )


def encode_zones(spark: SparkSession, data: Source) -> DataFrame:
    """Return each listing's zone encodings and estimated price (zone rent per sqm times area)."""
    tables = open_tables(spark, data)
    return with_zone_encodings(
        tables.listings, fit_zones(tables.train), is_train()
    ).select(
        *LISTING_KEY,
        "zone_group",
        "zone_encoded",
        "zone_rent_per_sqm",
        _estimated_price().alias("estimated_zone_price"),
    )


def cross_fit_zone_encodings(
    spark: SparkSession, data: Source, n_folds: int = 5
) -> DataFrame:
    """Compute out-of-fold target encodings for each training listing's zone.

    A listing's fold is its id modulo ``n_folds``; excluding that fold prevents target leakage. Test
    listings have no fold and are encoded from all training rents.
    """
    tables = open_tables(spark, data)
    fold = F.pmod("listing_id", F.lit(n_folds)).cast("int")
    encoder = CrossFitEncoder.fit(
        tables.train,
        "zone",
        "y",
        "square_meters",
        fold,
        n_folds,
        MIN_ZONE_LISTINGS,
        RARE_ZONE_GROUP,
    )
    listings = tables.listings.withColumn("fold", F.when(is_train(), fold))
    output_columns = "zone_group", "zone_encoded", "zone_rent_per_sqm"
    return encoder.apply(listings, F.col("fold"), *output_columns).select(
        *LISTING_KEY, "fold", *output_columns
    )


def encode_raw_zones(spark: SparkSession, data: Source) -> DataFrame:
    """Return the mean training rent of each listing's zone, without pooling rare zones."""
    tables = open_tables(spark, data)
    zone_means = fit_target_means(
        tables.train, "zone", "y", "zone_mean_rent", "n_rents"
    )
    return zone_means.attach(tables.listings).select(
        *LISTING_KEY,
        "zone",
        "zone_mean_rent",
        F.coalesce("n_rents", F.lit(0)).alias("n_rents"),
    )


def zone_coverage(spark: SparkSession, data: Source) -> DataFrame:
    """Classify each zone as 'frequent' (has its own encoding), 'rare' or 'unseen' in training."""
    n_train = F.col("n_train")
    status = F.when(n_train >= MIN_ZONE_LISTINGS, "frequent").when(n_train > 0, "rare")
    listings_with_zone = drop_null_rows(open_tables(spark, data).listings, ["zone"])
    return count_per_split(listings_with_zone, "zone").withColumn(
        "status", status.otherwise("unseen")
    )


def zone_encoding_correlation(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the correlation between training rents and their unpooled zone's mean rent."""
    correlation = correlation_ratio(open_tables(spark, data).train, "y", "zone")
    return correlation.withColumnRenamed("n_categories", "n_zones")


def zone_rate_baseline_errors(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the MAE of the baseline prediction (rent per sqm times area) for each zone group."""
    train = open_tables(spark, data).train
    valid_df = drop_null_rows(train, ["y"]).filter(F.col("square_meters") != 0)
    return (
        with_zone_encodings(valid_df, fit_zones(train), is_training=True)
        .groupBy("zone_group")
        .agg(
            F.count("*").alias("n"),
            F.max("zone_rent_per_sqm").alias("rent_per_sqm"),
            F.avg(F.abs(F.col("y") - _estimated_price())).alias("mae"),
        )
    )


def _estimated_price() -> Column:
    return safe_multiply(F.col("zone_rent_per_sqm"), F.col("square_meters"))
