from __future__ import annotations

import random

import numpy as np
import pytest

from rentloom.plans.chains import load_pipeline
from rentloom.plans.premiums import amenity_rent_premiums
from rentloom.sources.tables import Tables
from rentloom.stages.preparation import ListingPreparer
from tests.helpers import numbered, get_physical_plan, collect_rows, write_tables


def flat(rng: random.Random) -> dict:
    """Generate a listing where a balcony adds 3 to sqrt(rent).

    A garden is correlated with floor area but has no effect on rent.
    """
    area = rng.uniform(30, 150)
    zone = rng.randrange(4)
    flags = {
        "tv": True,
        "balcony": rng.random() < 0.5,
        "garden": rng.uniform(60, 120) < area,
    }
    sqrt_y = 15 + area / 6 + 2 * zone + 3 * flags["balcony"] + rng.gauss(0, 0.3)
    amenities = " | ".join(name for name, is_present in flags.items() if is_present)
    return {
        "y": sqrt_y**2,
        "square_meters": area,
        "zone": f"z{zone}",
        "other_features": amenities,
    }


def test_amenity_effects_match_ridge_regression_and_control_for_area(spark, tmp_path):
    rng = random.Random(1)
    out_dir = str(tmp_path / "out")
    listings = numbered(*(flat(rng) for _ in range(800)))
    data = write_tables(tmp_path / "data", train_raw=listings)
    actual = {
        row["value"]: row
        for row in collect_rows(amenity_rent_premiums(spark, data, out_dir))
    }
    assert (
        actual.keys() == {"tv", "balcony", "garden"}
        and actual["tv"]["n_listings"] == 800
    )
    assert actual["balcony"]["root_effect"] == pytest.approx(3, abs=0.3)
    assert actual["garden"]["root_effect"] == pytest.approx(0, abs=0.3)

    pipeline = load_pipeline(spark, out_dir)
    rows = (
        pipeline.transform(Tables(spark, data).train).select("features", "y").collect()
    )
    x = np.array([row.features.toArray() for row in rows])
    sqrt_y = np.sqrt([row.y for row in rows])
    x -= x.mean(axis=0)
    coefficients = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ sqrt_y)
    names = [f"amenities={value}" for value in actual]
    for row, idx in zip(
        actual.values(), pipeline.stages[-2].dictionary.positions_of(names)
    ):
        assert row["root_effect"] == pytest.approx(coefficients[idx], abs=1e-3)
        premium = (sqrt_y.mean() + coefficients[idx]) ** 2 - sqrt_y.mean() ** 2
        assert row["premium"] == pytest.approx(premium, abs=0.1)


def test_fit_transform_parses_once_and_matches_transform(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    stage = ListingPreparer(tables["gazetteer"])
    model, actual_df = stage.fit_transform(tables.train, ["listing_id", "y", "zone"])
    assert "other_features" not in get_physical_plan(actual_df)
    expected_df = model.transform(tables.train).select(*actual_df.columns)
    assert collect_rows(actual_df, "listing_id") == collect_rows(
        expected_df, "listing_id"
    )


def test_empty_input_returns_no_premiums(spark, empty_dir):
    result = amenity_rent_premiums(spark, empty_dir)
    assert result.columns == ["source", "value", "n_listings", "root_effect", "premium"]
    assert result.isEmpty()
