"""Tests comparing job output on a few synthetic listings with hand-calculated results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame

from rentloom.plans import (
    csv_types,
    drift,
    locations,
    market,
    preparation,
    quality,
    rooms,
    zones,
)
from tests.awkward_data import leaf, split
from tests.helpers import numbered, write_tables

COLUMNS = "zone y square_meters condominium_fees energy_efficiency_class conditions floor".split()
FLATS = [
    ("north", 1000.0, 50.0, 100.0, "a", "new", "1"),
    ("north", 1200.0, 60.0, 200.0, "a", "new", "1"),
    ("north", 1400.0, 70.0, None, "c", "excellent", "2"),
    ("north", 1600.0, 40.0, 0.0, None, "new", None),
    ("north", 1800.0, None, math.nan, "c", None, "attic"),
    ("south", 600.0, 30.0, 50.0, "g", "excellent", None),
]
SHARED_FIELDS = {
    "elevator": "yes",
    "contract_type": "rent",
    "description": "3 rooms, 2 bathrooms",
}

# Flats under 55 square metres score 31 (predicted rent 961); all others score 39 (rent 1521).
STUMP = [split(0, "square_meters", 55.0, 1, 2, 2), leaf(1, 31.0), leaf(2, 39.0)]


def assert_rows(actual_df: DataFrame, expected: list[tuple]) -> None:
    def normalize_rows(rows) -> list[str]:
        return sorted(
            repr([round(v, 3) if isinstance(v, float) else v for v in r]) for r in rows
        )

    assert normalize_rows(actual_df.collect()) == normalize_rows(expected)


@pytest.fixture(scope="module")
def flats(tmp_path_factory) -> str:
    updated_listing = {"listing_id": 1, "zone": "north", "contract_type": "rent"}
    return write_tables(
        tmp_path_factory.mktemp("flats"),
        train_raw=numbered(
            *({"w": 1.0, **SHARED_FIELDS, **dict(zip(COLUMNS, flat))} for flat in FLATS)
        ),
        test_raw=numbered(
            {"zone": "east", "square_meters": 10.0, "description": "1 room"}
        ),
        listing_feed=[
            {"message_id": 1, "square_meters": 1.0, **updated_listing},
            *[{"message_id": 2, "square_meters": 65.0, **updated_listing}] * 2,
            {
                "message_id": 3,
                "listing_id": 2,
                "square_meters": 85.0,
                "contract_type": "sale",
            },
        ],
        gazetteer=[{"place": "north", "lat": 45.4642, "lon": 9.19}],
        saved_model=[{"tree_id": 0, "nodes": STUMP}],
    )


def test_geocoding_tries_exact_then_normalized_then_partial_match(spark, tmp_path):
    places = ["Città", "citta", "a  b", "a", "b", "B", "nowhere"]
    gazetteer = [
        {"place": p, "lat": 16.0 * i, "lon": 9.0} for i, p in enumerate(places)
    ]
    names = [
        "Città",
        "CITTÀ!",
        "A - b",
        "x - b-a",
        "A-X",
        "x/a",
        "nowhere",
        "B",
        "B",
        None,
    ]
    rows = numbered(*({"zone": name} for name in names))
    data_dir = write_tables(
        tmp_path, train_raw=rows[:8], test_raw=rows[8:], gazetteer=gazetteer
    )
    assert_rows(
        locations.geocode_zones(spark, data_dir).drop("lon"),
        [
            ("Città", "exact", "Città", 0.0),
            ("B", "exact", "B", 80.0),
            ("CITTÀ!", "folded", "citta", 16.0),
            ("A - b", "folded", "a  b", 32.0),
            ("x - b-a", "part", "b", 64.0),
            *((name, "none", None, None) for name in ("A-X", "x/a", "nowhere")),
        ],
    )


def test_sparse_distances_aggregate_zones_with_same_coordinates(spark, tmp_path):
    latitudes = {"a": 45.4642, "b": 45.4642, "c": 45.4742}
    data_dir = write_tables(
        tmp_path,
        train_raw=numbered(*({"zone": zone} for zone in "aaabbccccx")),
        test_raw=numbered({"zone": "a"}, {"zone": "b"}, {}),
        gazetteer=[
            {"place": place, "lat": lat, "lon": 9.19}
            for place, lat in latitudes.items()
        ],
    )
    # One degree of latitude is 111.14 km at this location.
    expected = [("train", 45.4742, 9.19, 1.111, 4), ("test", 45.4642, 9.19, 0.0, 2)]
    assert_rows(locations.sparse_distances(spark, data_dir), expected)


def test_missing_value_counts_before_and_after_preparation(spark, flats):
    audit_df = preparation.feature_gap_audit(spark, flats).filter(
        "split = 'train' AND n_rows = 6"
    )
    assert_rows(
        audit_df.select("feature", "missing_before", "missing_after"),
        [
            ("is_available", 6, 0),
            ("energy_efficiency_class_encoded", 1, 0),
            ("conditions_encoded", 1, 0),
            ("floor_num", 2, 2),
            ("elevator_sign", 0, 0),
            ("num_bedrooms", 0, 0),
            ("condominium_fees", 2, 0),
            ("square_meters", 1, 1),
            ("zone_encoded", 0, 0),
            ("distance_to_duomo_km", 0, 1),
        ],
    )


def test_interaction_features_use_repaired_room_counts_and_pooled_zones(spark, flats):
    assert_rows(
        preparation.interaction_features(spark, flats).filter(
            "listing_id IN (1, 5, 6)"
        ),
        [
            ("train", 1, 100.0, 4, 70_000.0, 2800.0),
            ("train", 5, None, 4, None, 2800.0),
            ("train", 6, 60.0, 4, 18_000.0, 1200.0),
            ("test", 1, 0.0, 0, 6000.0, 0.0),
        ],
    )


def test_room_repair_summary_and_histograms(spark, tmp_path):
    texts = [
        "1 room",
        "2 bedrooms",
        "2 rooms",
        "4 rooms",
        "6 (1 bedroom, 1 other)",
        None,
    ]
    data_dir = write_tables(
        tmp_path, test_raw=numbered(*({"description": text} for text in texts))
    )
    assert_rows(
        rooms.room_repair_summary(spark, data_dir), [("test", 6, 3, 4.0, 1, 3, 2, 1)]
    )
    assert_rows(
        rooms.filled_room_histograms(spark, data_dir, bins=2),
        [
            ("total_rooms", 0, 2.0, 3.0, 1),
            ("total_rooms", 1, 3.0, 4.0, 1),
            ("num_bedrooms", 0, 1.0, 2.0, 1),
            ("num_bedrooms", 1, 2.0, 3.0, 1),
            ("num_other_rooms", 0, 0.5, 1.0, 0),
            ("num_other_rooms", 1, 1.0, 1.5, 2),
        ],
    )


def test_rents_for_largest_zone_and_energy_groups(spark, flats):
    assert_rows(
        market.top_zone_energy_rents(spark, flats),
        [
            ("north", 7, "new", 1, 3, 1200.0),
            ("north", 5, "excellent", 2, 2, 1400.0),
            ("south", 1, "excellent", 3, 1, 600.0),
        ],
    )


def test_fees_with_and_without_tv_grouping_key(spark, tmp_path):
    buildings = [
        ("yes", "Full  day concierge | centralized tv system", 300.0),
        ("yes", "full day concierge", 100.0),
        ("yes", "full day concierge|private shared garden", 0.0),
        ("no", "shared garden", None),
        ("maybe", None, 70.0),
    ]
    cols = ("elevator", "other_features", "condominium_fees")
    data_dir = write_tables(
        tmp_path, train_raw=numbered(*(dict(zip(cols, b)) for b in buildings))
    )
    assert_rows(
        market.fees_by_building(spark, data_dir),
        [
            (4, 1, 1, 1, 0, 300.0, 1),
            (4, 1, 1, 0, 0, 50.0, 2),
            (4, -1, 0, 0, 1, None, 1),
            (3, 1, 1, None, 0, 100.0, 3),
            (3, -1, 0, None, 1, None, 1),
        ],
    )


def test_zone_encoding_correlation_reflects_explained_rent_variance(spark, flats):
    # The sum of squares is 1,600,000 / 3 between zones and 400,000 within zones.
    assert_rows(
        zones.zone_encoding_correlation(spark, flats), [(6, 2, math.sqrt(4 / 7))]
    )


def test_missing_percentage_is_null_for_split_without_missing_values(spark, flats):
    result_df = quality.missing_percent_compare(spark, flats)
    assert_rows(
        result_df.filter(
            "column_name IN ('y', 'zone', 'w', 'square_meters', 'condominium_fees')"
        ),
        [
            ("w", None, 100.0),
            ("square_meters", 100 / 6, None),
            ("condominium_fees", 100 / 3, 100.0),
        ],
    )


def test_drift_report_compares_latest_messages_with_training_data(spark, flats):
    report_df = drift.feature_drift_report(spark, flats)
    assert_rows(
        report_df.filter("feature RLIKE '^(square|elevator|zone_encoded|contract)'"),
        [
            ("square_meters", 5, 2, 50.0, 75.0, 0.8),
            ("elevator_sign", 6, 0, 1.0, None, None),
            ("zone_encoded", 6, 2, 7600 / 6, 1000.0, 1 / 2 - 1 / 6),
            ("contract_rent", 6, 2, 1.0, 0.5, 0.5),
        ],
    )


def test_schema_is_inferred_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The malformed lines are synthetic test data.
    lines = [
        "",
        'bro"ken',
        "n,x,t",
        ' +7 ,1,"a,\nb"',
        "n,x,t",
        "1,2",
        "-2,NA,3",
        "-2,NA,3",
    ]
    (tmp_path / "in/a.csv").write_text("\n".join(lines))
    (tmp_path / "in/b.csv").write_text("n,e,none\n9223372036854775808,1e2,\n")
    (tmp_path / "in/c.csv").write_text("NA\n")
    assert_rows(
        csv_types.infer_from_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        [
            ("a.csv", 1, "n", "bigint", 3, 0, 0, -2.0, 7.0),
            ("a.csv", 2, "x", "double", 3, 2, 0, 1.0, 1.0),
            ("a.csv", 3, "t", "string", 3, 0, 1, None, None),
            ("b.csv", 1, "n", "double", 1, 0, 0, 2.0**63, 2.0**63),
            ("b.csv", 2, "e", "double", 1, 0, 0, 100.0, 100.0),
            ("b.csv", 3, "none", "double", 1, 1, 0, None, None),
            ("c.csv", 1, "NA", "string", 0, 0, 0, None, None),
        ],
    )
    records_df = csv_types.read_typed_records(spark, str(tmp_path / "out"), "a.csv")
    assert_rows(records_df, [(7, 1.0, "a,\nb"), (-2, None, "3"), (-2, None, "3")])
