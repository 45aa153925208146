"""Tests for reports with no exact SQL equivalent, and for ordering, determinism and outputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rentloom.plans import amenities, exploration, market, quality, rooms, training
from rentloom.plans.availability import filter_availability_window
from rentloom.schema import TEXT_COLUMNS
from rentloom.sources.tables import Tables
from tests.helpers import numbered, read_rows, collect_rows, write_tables


def slope_test(listings_df, column: str) -> tuple[float, float]:
    """Return the slope's t-statistic and p-value for ``column`` against availability presence.

    Regression on a 0/1 indicator is equivalent to a pooled t-test.
    """
    is_present = F.isnotnull("availability").cast("int").alias("present")
    df = listings_df.select(is_present, column).dropna()
    df = VectorAssembler(inputCols=["present"], outputCol="features").transform(df)
    summary = LinearRegression(labelCol=column, solver="normal").fit(df).summary
    return summary.tValues[0], summary.pValues[0]


@pytest.mark.parametrize("tables", ["market_dir", "awkward_dir"])
def test_t_tests_match_linear_regression(spark, request, tables):
    data = Tables(spark, request.getfixturevalue(tables))
    (rent,) = collect_rows(quality.missingness_rent_ttest(spark, data))
    assert (rent["t"], rent["p"]) == pytest.approx(slope_test(data.train, "y"))

    fees, area, weight = collect_rows(
        quality.missingness_ttest_sweep(spark, data), "column_name"
    )
    for row in (fees, area):
        assert (row["t"], row["p"]) == pytest.approx(
            slope_test(data.test, row["column_name"])
        )
        assert row["significant"] == (row["p"] < 0.05)
    assert (weight["column_name"], weight["mean_present"], weight["t"]) == (
        "w",
        1.0,
        None,
    )


def test_t_tests_return_null_statistics_for_empty_tables(spark, empty_dir):
    assert quality.missingness_rent_ttest(spark, empty_dir).collect() == [
        (0, 0, *[None] * 5)
    ]
    assert quality.missingness_ttest_sweep(spark, empty_dir).count() == 3


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write tables with enough distinct values in one zone to force sketches to approximate."""
    listings = [
        {
            "zone": "hot" if i % 3 else f"z{i % 999}",
            "y": (i * 7919 % 30011) ** 1.5,
            "floor": str(i),
        }
        for i in range(60_000)
    ]
    train = numbered(*listings[:50_000])
    test = numbered(*listings[40_000:])
    return write_tables(
        tmp_path_factory.mktemp("crowded"), train_raw=train, test_raw=test
    )


@pytest.mark.parametrize("tables", ["crowded_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    splits = {split: read_rows(data_dir, f"{split}_raw") for split in ("train", "test")}
    splits["all"] = splits["train"] + splits["test"]
    estimates = collect_rows(quality.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == len(splits) * len(TEXT_COLUMNS)
    for row in estimates:
        values = [listing[row["column_name"]] for listing in splits[row["split"]]]
        assert row["n_values"] == len(values) - values.count(None)
        assert row["approx_distinct"] == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )


@pytest.mark.parametrize("tables", ["crowded_dir", "awkward_dir"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rents = defaultdict(list)
    for listing in read_rows(data_dir, "train_raw"):
        if (
            listing["zone"] is not None
            and listing["y"] is not None
            and math.isfinite(listing["y"])
        ):
            rents[listing["zone"]].append(listing["y"])

    estimates = collect_rows(market.approx_zone_rent_quartiles(spark, data_dir))
    assert {row["zone"]: row["n"] for row in estimates} == {
        z: len(r) for z, r in rents.items()
    }
    for row in estimates:
        sorted_rents = sorted(rents[row["zone"]])
        n = row["n"]
        for name, quantile in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert sorted_rents[min_rank - 1] <= row[name] <= sorted_rents[max_rank - 1]


def test_validation_split_is_balanced_across_zones_and_ids(spark, crowded_dir):
    assigned = collect_rows(training.split_train_validation(spark, crowded_dir))
    assert Counter(row["subset"] for row in assigned) == {
        "fit": 40_000,
        "validation": 10_000,
    }
    for key_fn in (lambda row: row["zone"], lambda row: row["listing_id"] // 5001):
        sizes = Counter(map(key_fn, assigned))
        held_out = Counter(
            key_fn(row) for row in assigned if row["subset"] == "validation"
        )
        assert all(
            abs(held_out[g] - size / 5) <= 2 * math.sqrt(size)
            for g, size in sizes.items()
        )


def test_description_sample_is_deterministic_and_includes_parsed_fields(
    spark, market_dir
):
    sample = collect_rows(rooms.sample_parsed_descriptions(spark, market_dir), "draw")
    repartitioned = Tables(
        spark, train_raw=Tables(spark, market_dir).train.repartition(5)
    )
    assert (
        collect_rows(rooms.sample_parsed_descriptions(spark, repartitioned), "draw")
        == sample
    )
    assert [row["draw"] for row in sample] == list(range(1, 11))

    parsed_df = (
        rooms.parse_descriptions(spark, market_dir)
        .filter("split = 'train'")
        .drop("split")
    )
    by_id = {row["listing_id"]: row for row in collect_rows(parsed_df)}
    assert all(by_id[row["listing_id"]].items() <= row.items() for row in sample)


def test_reports_return_rows_in_sort_order(spark, awkward_dir):
    zones = [row["zone"] for row in market.rent_by_zone(spark, awkward_dir).collect()]
    assert zones == sorted(zones)
    counts = [
        row["n"] for row in amenities.amenity_vocabulary(spark, awkward_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    means = market.energy_score_means(spark, awkward_dir).collect()
    assert means == sorted(
        means, key=lambda row: (row["by_column"], -(row["mean_score"] or 0))
    )


def test_room_audit_writes_violation_counts(spark, awkward_dir, tmp_path):
    violations = collect_rows(rooms.room_rule_audit(spark, awkward_dir, str(tmp_path)))
    counts = spark.read.parquet(str(tmp_path / "room_rule_counts")).collect()
    assert {(split, rule): n for split, rule, n in counts} == Counter(
        (row["split"], row["rule_name"]) for row in violations
    )


def test_explore_listings_writes_all_reports_and_overwrites_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    def read_report(report: str):
        return spark.read.parquet(str(tmp_path / report))

    index = collect_rows(
        exploration.explore_listings(spark, awkward_dir, str(tmp_path))
    )
    assert Counter(row["basis"] for row in index) == {"whole": 7, "filtered": 11}
    assert all(read_report(row["report"]).count() == row["n_rows"] > 0 for row in index)
    n_expected = (
        filter_availability_window(spark, awkward_dir)
        .filter("zone IS NOT NULL")
        .count()
    )
    assert (
        read_report("rent_by_zone").agg(F.sum("observations")).first()[0] == n_expected
    )
    assert (
        read_report("profile_columns").filter("split = 'train'").first()["n_rows"]
        == 400
    )

    index = collect_rows(exploration.explore_listings(spark, empty_dir, str(tmp_path)))
    assert len(index) == 18
    assert read_report("rent_by_zone").count() == 0
