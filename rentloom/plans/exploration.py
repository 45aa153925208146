"""Run the full exploratory analysis of the listings as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.sizing import ensure_parallelism
from rentloom.parallel import map_concurrently, run_concurrently
from rentloom.plans import amenities, availability, locations, market, quality, rooms
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import (
    Source,
    Tables,
    open_tables,
    create_small_df,
    write_table,
)

# Like the two profiling reports, these run on the raw tables, before any training rows are dropped.
UNFILTERED_REPORTS = {
    "missingness_rent_ttest": quality.missingness_rent_ttest,
    "missing_availability_by_category": quality.missing_availability_by_category,
    "missingness_ttest_sweep": quality.missingness_ttest_sweep,
    "availability_date_outliers": availability.availability_date_outliers,
    "availability_by_year": availability.availability_by_year,
}

# These run on the same listings as the model, with availability date outliers removed.
FILTERED_REPORTS = {
    "energy_correlations": market.energy_correlations,
    "energy_score_means": market.energy_score_means,
    "rent_by_conditions": market.rent_by_conditions,
    "top_zone_energy_rents": market.top_zone_energy_rents,
    "kitchen_totals": rooms.kitchen_totals,
    "room_rule_audit": rooms.broken_room_rules,
    "amenity_vocabulary": amenities.amenity_vocabulary,
    "fees_by_building": market.fees_by_building,
    "rent_by_zone": market.rent_by_zone,
    "rent_by_contract": market.rent_by_contract,
    "unresolved_zones": locations.unresolved_zones,
}


def explore_listings(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each report to a table of the same name, and return an index of the reports.

    The reports run concurrently, and each overwrites its previous output.
    """
    folder = resolve_output_folder(spark, output_dir, "explore_listings")
    raw_tables = open_tables(spark, data)
    report_index = []

    def write_report(name: str, basis: str, report: DataFrame) -> DataFrame:
        written = write_table(report, f"{folder}/{name}")
        report_index.append((name, basis, written.count()))
        return written

    def write_reports(reports: dict, basis: str, tables: Tables) -> None:
        map_concurrently(
            spark,
            lambda name: write_report(name, basis, reports[name](spark, tables)),
            reports,
        )

    def write_profiles() -> None:
        profile = write_report(
            "profile_columns", "whole", quality.profile_columns(spark, raw_tables)
        )
        write_report(
            "missing_percent_compare", "whole", quality.missing_percentages(profile)
        )

    run_concurrently(
        spark,
        lambda: write_reports(
            FILTERED_REPORTS, "filtered", _materialize_filtered_tables(raw_tables)
        ),
        lambda: write_reports(UNFILTERED_REPORTS, "whole", raw_tables),
        write_profiles,
    )
    return create_small_df(
        spark, sorted(report_index), "report string, basis string, n_rows bigint"
    )


def _materialize_filtered_tables(raw_tables: Tables) -> Tables:
    """Materialize the filtered listings so that dates and descriptions are parsed only once.

    The reports only check the raw description for null, so its text is replaced by an empty string.
    """

    def parse_and_materialize(listings: DataFrame) -> DataFrame:
        parsed = rooms.with_description_fields(
            ensure_parallelism(listings, "listing_id")
        )
        placeholder = F.when(F.isnotnull("description"), "")
        return materialize(
            parsed.withColumn("description", placeholder).drop("w", "availability")
        )

    filtered_train = availability.filter_by_availability_date(raw_tables.train)
    train, test = map_concurrently(
        raw_tables.spark, parse_and_materialize, [filtered_train, raw_tables.test]
    )
    return raw_tables.narrowed(train_raw=train, test_raw=test)
