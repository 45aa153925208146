"""Tests for preparation and pricing outputs and their persisted state."""

from __future__ import annotations

import re

import pytest

from rentloom.limits import BROADCAST_BYTES
from rentloom.models.columns import column_name, feature_names
from rentloom.operators.lookup import HotKeys
from rentloom.plans import (
    amenities,
    contract_types,
    preparation,
    preparation_sql,
    preprocessor,
)
from rentloom.plans.features import NUMERIC_FEATURES
from rentloom.sources.tables import SCHEMAS, Tables
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    read_rows,
    collect_rows,
    settings,
    write_tables,
)


def decode_indicators(row: dict, names: list[str], prefix: str) -> list[str]:
    """Return the sorted values whose indicator columns are 1 in a wide-format row."""
    indicators = [name for name in names if name.startswith(prefix)]
    return sorted(
        name.removeprefix(prefix) for name in indicators if row[column_name(name)] == 1
    )


def assert_wide_equals_compact(wide_df, compact_df, key: str) -> None:
    names = feature_names(wide_df)
    for wide_row, row in zip(
        collect_rows(wide_df, key), collect_rows(compact_df, key), strict=True
    ):
        # Models expect doubles, so all features are read back as doubles, even 18-digit products.
        doubles = {name: row[name] and float(row[name]) for name in NUMERIC_FEATURES}
        assert {name: wide_row[name] for name in NUMERIC_FEATURES} == doubles
        assert (wide_row[key], wide_row.get("y")) == (row[key], row.get("y"))
        assert decode_indicators(wide_row, names, "amenity_") == row["amenities"]
        assert set(decode_indicators(wide_row, names, "contract_")) == {
            row["contract_type"]
        } - {None}


def test_prepared_rows_can_be_recomputed_from_shared_storage_alone(
    spark, awkward_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path, **{name: read_rows(awkward_dir, name) for name in SCHEMAS}
    )
    prepared_df = preparation.prepare(spark, data_dir).rows.drop("zone")
    write_tables(tmp_path)
    spark.catalog.clearCache()
    assert_matches_sql(prepared_df, awkward_dir, preparation_sql.PREPARED_LISTINGS)


def test_separate_joins_for_hot_and_cold_zones_preserve_results(
    spark, market_dir, monkeypatch
):
    monkeypatch.setattr(preprocessor, "BUSIEST_ZONES", 5)
    with settings(spark, {BROADCAST_BYTES: 5000}):
        prepared_df = preparation.prepare(spark, market_dir).rows.drop("zone")
        assert_matches_sql(prepared_df, market_dir, preparation_sql.PREPARED_LISTINGS)


def test_only_incomplete_listings_are_reshuffled_when_broadcast_is_disabled(
    spark, market_dir, monkeypatch
):
    fitted = preparation.prepare(spark, market_dir, ["test"])
    parsed_df = preprocessor.parse_and_store(Tables(spark, market_dir).test)
    stored_dfs, key_cols = [], []
    materialize = preprocessor.materialize
    of_counts = HotKeys.of_counts
    monkeypatch.setattr(
        preprocessor, "materialize", lambda df: stored_dfs.append(df) or materialize(df)
    )
    monkeypatch.setattr(
        HotKeys, "of_counts", lambda df, by: key_cols.append(by) or of_counts(df, by)
    )
    with settings(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result = fitted.preprocessor.apply(parsed_df, fitted.distances, ["listing_id"])
        all_rows_plan = get_physical_plan(stored_dfs[-1])
        final_plan = get_physical_plan(result)

    def count_salted_joins(plan: str) -> int:
        return len(re.findall("SortMergeJoin.*_salt", plan))

    complete_plan, incomplete_plan = final_plan.split("FileScan", 1)
    assert list(
        map(count_salted_joins, (all_rows_plan, complete_plan, incomplete_plan))
    ) == [1, 0, 3]
    assert [keys for keys in key_cols if "zone" in keys] == [["zone"]]


def test_encoders_write_one_indicator_column_per_value(spark, awkward_dir, tmp_path):
    key = ("split", "listing_id")
    tokens = collect_rows(
        amenities.encode_amenities(spark, awkward_dir, str(tmp_path)), *key
    )
    contracts = collect_rows(
        contract_types.encode_contract_types(spark, awkward_dir, str(tmp_path)), *key
    )

    flags_df = spark.read.parquet(str(tmp_path / "amenity_flags"))
    assert "amenity_" in flags_df.columns
    for row, expected in zip(collect_rows(flags_df, *key), tokens, strict=True):
        assert (
            decode_indicators(row, feature_names(flags_df), "amenity_")
            == expected["amenities"]
        )

    flags_df = spark.read.parquet(str(tmp_path / "contract_flags"))
    for row, expected in zip(collect_rows(flags_df, *key), contracts, strict=True):
        assert list(row.values())[2:] == expected["contract_flags"]
