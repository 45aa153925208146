"""Tests that cross-fitting keeps a training listing's rent from leaking into its zone features."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentloom.plans.zones import cross_fit_zone_encodings, encode_zones
from rentloom.sources.tables import Tables
from tests.helpers import assert_same_rows, collect_rows, write_tables


def test_outlier_rent_does_not_leak_into_its_own_fold(spark, awkward_dir):
    train_df = Tables(spark, awkward_dir).train
    outlier_df = train_df.withColumn(
        "y", F.expr("if(pmod(listing_id, 5) = 2, 1e200, y)")
    )
    before, after = (
        collect_rows(
            cross_fit_zone_encodings(spark, data).filter("split = 'train'"),
            "listing_id",
        )
        for data in (awkward_dir, Tables(spark, awkward_dir, train_raw=outlier_df))
    )
    assert {old["fold"] for old, new in zip(before, after) if old != new} == {
        0,
        1,
        3,
        4,
    }


def test_uses_standard_encodings_for_test_split(spark, awkward_dir):
    actual_df = (
        cross_fit_zone_encodings(spark, awkward_dir).filter("fold IS NULL").drop("fold")
    )
    expected_df = (
        encode_zones(spark, awkward_dir)
        .filter("split = 'test'")
        .select(actual_df.columns)
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_single_fold_zone_falls_back_to_out_of_fold_means(spark, tmp_path):
    listing = {"zone": "a", "y": 900.0, "square_meters": 30.0}
    fold_1 = [{"listing_id": odd_id, **listing} for odd_id in (-3, -1, 1, 3, 5)]
    fold_0 = [
        {"listing_id": 0, "y": 100.0, "square_meters": 0.0},
        {"listing_id": 2, "y": 300.0},
    ]
    fold_0 += [{"listing_id": 4, "square_meters": 8.0}]
    result = cross_fit_zone_encodings(
        spark, write_tables(tmp_path, train_raw=fold_1 + fold_0), 2
    )
    assert set(result.drop("split", "listing_id").collect()) == {
        (1, "a", 200.0, 50.0),
        (0, "zone_other", 900.0, 30.0),
    }
