"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from rentloom.plans import (
    availability,
    imputation,
    market,
    preparation,
    quality,
    rooms,
    zones,
)
from rentloom.sources.tables import Tables
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def large_tables(spark, market_dir, tmp_path):
    """Simulate large tables for the planner, with many input splits and auto-broadcast disabled."""
    for name in ("train_raw", "test_raw", "gazetteer"):
        df = Tables(spark, market_dir)[name].repartition(
            spark.sparkContext.defaultParallelism
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
        "spark.sql.files.maxPartitionBytes": 1 << 20,
    }
    with settings(spark, conf):
        yield str(tmp_path)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_fitted_preparation_avoids_shuffles_and_python_udfs(spark, large_tables):
    plan = get_physical_plan(preparation.prepare(spark, large_tables).wide("train"))
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "job",
    [
        availability.parse_availability,
        imputation.impute_energy_class,
        imputation.impute_conditions_by_rent,
        imputation.impute_floor,
        imputation.impute_fees_global_median,
        quality.listings_with_gaps,
        rooms.repair_room_counts,
        zones.encode_zones,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, large_tables, job):
    assert not re.search(
        r"\bExchange|Python", get_physical_plan(job(spark, large_tables))
    )


def test_jobs_prune_unused_columns(spark, large_tables):
    plan = get_physical_plan(market.rent_by_contract(spark, large_tables))
    assert get_scanned_columns(plan) == {"contract_type", "y"}
    assert "PushedFilters: [IsNotNull(contract_type)]" in plan
    plan = get_physical_plan(rooms.parse_descriptions(spark, large_tables))
    assert get_scanned_columns(plan) == {"listing_id", "description"}


def test_samples_and_previews_avoid_global_sort(spark, large_tables):
    for job in (rooms.sample_parsed_descriptions, quality.preview_listings):
        plan = get_physical_plan(job(spark, large_tables))
        assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
