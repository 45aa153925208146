"""Listing availability: parsing, filtering out implausible dates, and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import availability
from rentloom.operators.aggregates import value_counts
from rentloom.operators.histograms import histogram
from rentloom.schema import LISTING_COLUMNS
from rentloom.sources.tables import LISTING_KEY, Source, Tables, open_tables

# Inclusive range of availability dates accepted for training.
VALID_DATE_RANGE = (date(2022, 1, 1), date(2024, 12, 31))

# Dates outside this range are reported as outliers.
DATE_OUTLIER_BOUNDS = (date(2022, 1, 1), date(2025, 1, 1))


def filter_by_availability_date(
    listings_df: DataFrame, window: tuple[date, date] = VALID_DATE_RANGE
) -> DataFrame:
    """Keep listings whose availability date is within ``window`` or null."""
    is_in_range = availability.availability_date("availability").between(*window)
    return listings_df.filter(F.coalesce(is_in_range, F.lit(True)))


def open_filtered_tables(spark: SparkSession, data: Source) -> Tables:
    """Open the input tables for modelling, excluding training listings with out-of-range dates."""
    tables = open_tables(spark, data)
    return tables.narrowed(train_raw=filter_by_availability_date(tables.train))


def parse_availability(spark: SparkSession, data: Source) -> DataFrame:
    """Parse availability text into a date, an available-now flag and an ordinal code."""
    text = F.col("availability")
    return open_tables(spark, data).listings.select(
        *LISTING_KEY,
        availability.availability_or_unknown(text).alias("availability"),
        availability.availability_date(text).alias("availability_date"),
        availability.is_available(text).alias("is_available"),
        availability.availability_code(text).alias("availability_encoded"),
    )


def filter_availability_window(spark: SparkSession, data: Source) -> DataFrame:
    """Return the training listings that pass the date filter. No other cleaning step drops rows."""
    parsed_date = availability.availability_date("availability").alias(
        "availability_date"
    )
    return open_filtered_tables(spark, data).train.select(
        "listing_id", parsed_date, "y", *LISTING_COLUMNS
    )


def availability_date_outliers(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per outlier date, labelling each date 'early' or 'late'."""
    min_date, max_date = DATE_OUTLIER_BOUNDS
    date_col = F.col("availability_date")
    side = F.when(date_col < min_date, "early").otherwise("late").alias("side")
    outliers_df = _load_availability_dates(spark, data).filter(
        ~date_col.between(min_date, max_date)
    )
    return value_counts(outliers_df, date_col).select(date_col, side, "n")


def availability_by_year(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings by availability year, excluding those without a date."""
    year = F.year("availability_date").alias("availability_year")
    return value_counts(_load_availability_dates(spark, data), year).orderBy(
        "availability_year"
    )


def availability_date_histogram(
    spark: SparkSession, data: Source, bins: int = 50
) -> DataFrame:
    """Return a histogram of availability dates, with bin edges in days since 1970-01-01."""
    epoch_days_df = _load_availability_dates(spark, data).select(
        F.unix_date("availability_date").alias("day")
    )
    return histogram(epoch_days_df, "day", bins)


def _load_availability_dates(spark: SparkSession, data: Source) -> DataFrame:
    # Use explode to block predicate pushdown, which would otherwise parse the text twice.
    parsed_date = F.explode(F.array(availability.availability_date("availability")))
    dates_df = open_tables(spark, data).listings.select(
        parsed_date.alias("availability_date")
    )
    return dates_df.filter(F.isnotnull("availability_date"))
