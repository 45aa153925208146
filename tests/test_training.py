"""Tests for the training jobs' holdout accuracy and saved artifacts."""

from __future__ import annotations

import inspect
import json
import math
import statistics

import pytest
from rentloom.models.registry import ModelRegistry
from rentloom.plans import training
from rentloom.plans.availability import filter_availability_window
from tests.awkward_data import make_learnable_tables
from tests.helpers import read_rows, collect_rows, write_tables


class MarketBaseline:
    """Baseline statistics from the labelled listings, used to evaluate every model."""

    def __init__(self, spark, data_dir: str):
        valid_df = filter_availability_window(spark, data_dir).filter("y >= 0")
        rows = collect_rows(
            valid_df.withColumn("subset", training.sample_holdout(valid_df).subset)
        )
        y_train, y_val = (
            [r["y"] for r in rows if r["subset"] == s] for s in ("fit", "validation")
        )
        self.sizes = (len(rows) - math.ceil(len(rows) / 5), math.ceil(len(rows) / 5))
        self.mean_rent = statistics.fmean(y_train)
        self.mae_of_mean = statistics.fmean(
            abs(rent - self.mean_rent) for rent in y_val
        )
        self.areas = {
            r["listing_id"]: r["square_meters"] for r in read_rows(data_dir, "test_raw")
        }

    def assert_beaten_by(self, results: list[dict]) -> None:
        for row in results:
            assert (row["n_fit"], row["n_validation"]) == self.sizes
            assert row["val_mae"] < 0.75 * self.mae_of_mean

    def assert_plausible(self, predictions: list[dict]) -> None:
        assert [row["listing_id"] for row in predictions] == sorted(self.areas)
        pairs = [
            (self.areas[row["listing_id"]], row["y_predicted"]) for row in predictions
        ]
        assert statistics.fmean(p for _, p in pairs) == pytest.approx(
            self.mean_rent, rel=0.15
        )
        valid_area_pairs = [
            pair for pair in pairs if pair[0] is not None and pair[0] > 0
        ]
        assert statistics.correlation(*zip(*valid_area_pairs)) > 0.6
        assert [price for _, price in pairs[-10:]] == [price for _, price in pairs[:10]]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **make_learnable_tables(seed=2)
    )


@pytest.fixture(scope="module")
def market(spark, data_dir) -> MarketBaseline:
    return MarketBaseline(spark, data_dir)


def test_hyperparameter_search_logs_trials_and_saves_best_model(
    spark, data_dir, market, tmp_path
):
    trials = collect_rows(
        training.train_rent_model(spark, data_dir, str(tmp_path), 100), "trial"
    )
    market.assert_beaten_by(trials)
    assert [list(row.values())[:5] for row in trials] == [
        [1, 4, 0.02, 0.8, 0.8],
        [2, 5, 0.03, 0.8, 0.9],
        [3, 6, 0.05, 0.9, 1.0],
    ]
    (best_trial,) = [row for row in trials if row["is_best"]]
    assert best_trial["val_mae"] == min(row["val_mae"] for row in trials)

    registry = ModelRegistry(spark, str(tmp_path))
    runs = collect_rows(registry.runs(), "model_version")
    model = registry.load()
    assert [run["val_mae"] for run in runs] == [row["val_mae"] for row in trials]
    assert len(model.trees) == 1 + best_trial["n_rounds"]
    assert len(model.features) == len(json.loads(runs[0]["signature"])["fields"])
    assert not {"y", "listing_id"} & set(model.features)
