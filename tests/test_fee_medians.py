"""Tests that sketch medians stay within their rank error and count each input line once."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.operators.imputation import fit_group_median, fit_overall_median
from rentloom.operators.ledger import SeenIdTracker
from rentloom.operators.sketches import MedianSketches
from rentloom.plans.fee_medians import FeeSummaries, update_fee_medians
from rentloom.schema import DELIVERED_LISTING_SCHEMA
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import create_small_df
from tests.helpers import numbered, collect_rows, write_tables


def get_building_key(listing: dict) -> tuple | None:
    tokens = [
        " ".join(t.lower().split())
        for t in (listing["other_features"] or "").split("|")
    ]
    key = listing["elevator"], "full day concierge" in tokens, "shared garden" in tokens
    return key if key[0] in ("yes", "no") else None


def test_fee_medians_start_null_and_update_incrementally(spark, tmp_path):
    data = write_tables(tmp_path / "data", test_raw=numbered({"elevator": "yes"}))
    assert update_fee_medians(spark, data, str(tmp_path)).collect() == [
        (1, None, "overall", 0, 0)
    ]

    summaries = FeeSummaries(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, fees in {"b.csv": [0, 0], "a.csv": [70, 80, 90]}.items():
        records = [f"{',' * 9}yes,,{fee}," for fee in fees]
        (input_dir / name).write_text(
            "\n".join([",".join(DELIVERED_LISTING_SCHEMA.names), *records])
        )
        assert summaries.add_files(str(input_dir)) == 1 + len(fees)
    assert update_fee_medians(spark, data, str(tmp_path)).collect() == [
        (1, 70.0, "group", 0, 5)
    ]


def test_merged_sketches_stay_small_and_within_half_percent_rank_error(spark):
    def sketch_range(start: int, end: int) -> MedianSketches:
        df = spark.range(start, end).selectExpr(
            "sqrt(id) AS value", "id % 3 = 0 AS kind"
        )
        return MedianSketches.of(df, "value", ["kind"])

    bounds = [0, 7, 900_000, 1_000_001, 1_100_000, 2_000_000]
    sketches = sketch_range(0, 0)
    for i in (3, 0, 4, 1, 2):
        merged = sketches.merge(sketch_range(bounds[i], bounds[i + 1]))
        sketches = replace(merged, rows=materialize(merged.rows))
    rows = collect_rows(sketches.medians(), "kind") + collect_rows(
        sketches.medians(overall=True)
    )
    assert [row["n"] for row in rows] == [1_333_333, 666_667, 2_000_000]
    assert np.array([row["median"] ** 2 / 2e6 for row in rows]) == pytest.approx(
        0.5, abs=0.005
    )
    assert sketches.rows.agg(F.max(F.length("sketch"))).first()[0] < 64 << 10


def test_imputers_support_approximate_medians(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 9.0), (None, 7.0), (None, 8.0)]
    null_rows = [("a", None), ("b", None), (None, None)]
    df = create_small_df(spark, rows + null_rows, "kind string, value double")
    for imputer, expected in (
        (fit_group_median(df, "value", ["kind"], approximate=True), [2.0, 7.0, 7.0]),
        (fit_overall_median(df, "value", approximate=True), [7.0, 7.0, 7.0]),
    ):
        imputed = dict(imputer.apply(df.filter("value IS NULL")).collect())
        assert [imputed[key] for key, _ in null_rows] == expected


def test_seen_id_tracker_has_set_semantics(spark):
    def create_ids_df(pairs):
        return create_small_df(spark, pairs, "scope string, number long")

    rng = random.Random(3)
    base_ids = [0, 2**15, -(2**15), 2**63 - 20, -(2**63) + 20]
    tracker = SeenIdTracker.of(create_ids_df([]), "scope", "number")
    seen = set()
    for _ in range(3):
        ids = (rng.choice(base_ids) + rng.randint(-19, 19) for _ in range(200))
        batch = [(rng.choice("ab"), record_id) for record_id in ids]
        assert sorted(tracker.unseen(create_ids_df(batch)).collect()) == sorted(
            set(batch) - seen
        )
        tracker = tracker.extended(create_ids_df(batch))
        seen = seen | set(batch)

    ids_df = spark.range(1, 1_000_001).selectExpr("'a' AS scope", "id AS number")
    assert SeenIdTracker.of(ids_df, "scope", "number").rows.count() == math.ceil(
        1_000_000 / 2**15
    )
