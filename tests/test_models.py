"""Tests for scoring and explanations against brute force, and for boosting on synthetic data."""

from __future__ import annotations

import itertools
import math
import random
from dataclasses import replace
from urllib.parse import unquote

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentloom.limits import MAX_MODEL_NODES
from rentloom.models.columns import column_name
from rentloom.models.ensemble import Ensemble, MalformedModelError
from rentloom.models.registry import ModelRegistry, Run
from rentloom.models.staged import compute_staged_errors, find_best_iteration
from rentloom.models.vectors import FeatureVectors
from rentloom.plans.features import to_wide_format
from rentloom.sources.tables import create_small_df
from tests.awkward_data import leaf, split
from tests.helpers import collect_rows, settings

FEATURES = ("a", "b", "c", "d", "e")


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate an unbalanced tree with repeated features and zero-cover branches."""
    nodes, node_ids = [], itertools.count(1)

    def build_subtree(node_id: int, remaining_depth: int, cover: float) -> None:
        if remaining_depth == 0 or (node_id and rng.random() < 0.15):
            nodes.append(leaf(node_id, rng.uniform(-2, 2), cover))
            return
        yes_id, no_id = next(node_ids), next(node_ids)
        rule = rng.choice(FEATURES), rng.randrange(1, 4)
        nodes.append(
            split(
                node_id, *rule, yes_id, no_id, rng.choice([yes_id, no_id]), cover=cover
            )
        )
        build_subtree(yes_id, remaining_depth - 1, rng.randrange(0, 9))
        build_subtree(no_id, remaining_depth - 1, rng.randrange(1, 9))

    build_subtree(0, depth, 10)
    return rng.sample(nodes, len(nodes))


def expected_score(trees: list[list[dict]], row: dict, known_features) -> float:
    def visit(nodes: dict, node_id: int) -> float:
        node = nodes[node_id]
        if "feature" not in node:
            return node["leaf_value"]
        if node["feature"] in known_features:
            value = row[node["feature"]]
            branch = (
                "missing"
                if value is None
                else "yes" if value < node["threshold"] else "no"
            )
            return visit(nodes, node[f"{branch}_node"])
        children = [nodes[node["yes_node"]], nodes[node["no_node"]]]
        total_cover = sum(child["cover"] for child in children)
        return sum(
            child["cover"] / total_cover * visit(nodes, child["node"])
            for child in children
        )

    return sum(visit({node["node"]: node for node in nodes}, 0) for nodes in trees)


def shapley_value(trees: list[list[dict]], row: dict, feature: str) -> float:
    other_features = [name for name in FEATURES if name != feature]
    return sum(
        (
            expected_score(trees, row, (*coalition, feature))
            - expected_score(trees, row, coalition)
        )
        / (len(FEATURES) * math.comb(len(other_features), size))
        for size in range(len(FEATURES))
        for coalition in itertools.combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def trees() -> list[list[dict]]:
    rng = random.Random(11)
    null_branch_tree = [
        split(0, "a", 2, 1, 2, 3),
        leaf(1, 1.0),
        leaf(2, 2.0),
        leaf(3, 9.0),
    ]
    return [
        null_branch_tree,
        *(random_tree(rng, depth) for depth in (0, 1, 2, 3, 4, 5, 7, 9)),
    ]


@pytest.fixture
def table(spark):
    rng = random.Random(12)
    rows = [(i, *rng.choices([None, 0.0, 1.0, 2.0, 2.5, 3.0], k=5)) for i in range(40)]
    schema = ", ".join(["listing_id long", *(f"{name} double" for name in FEATURES)])
    return create_small_df(spark, rows, schema).coalesce(1)


def test_scores_match_reference_tree_traversal(trees, table):
    for row in collect_rows(
        table.withColumn("score", Ensemble.from_nodes(trees).score(table))
    ):
        assert row["score"] == pytest.approx(expected_score(trees, row, FEATURES))


def test_sparse_vector_scores_match_column_scores(trees, table):
    model = Ensemble.from_nodes(trees)
    subset_df = table.drop("c")
    vectors = FeatureVectors.of_columns(subset_df)
    assert vectors.rows.select(vectors.score(model)).collect() == (
        subset_df.select(model.score(subset_df)).collect()
    )


def test_staged_errors_match_truncated_ensembles(trees, table):
    metrics = {"miss": lambda label, score: np.abs(label - score)}
    model = Ensemble.from_nodes(trees)
    rows = collect_rows(table)
    staged_df = compute_staged_errors(
        model, table.repartition(3), F.col("listing_id"), metrics
    )
    for n_trees, actual in enumerate(collect_rows(staged_df, "tree"), start=1):
        scores = (expected_score(trees[:n_trees], row, FEATURES) for row in rows)
        mae = np.mean(
            [abs(row["listing_id"] - score) for row, score in zip(rows, scores)]
        )
        assert actual == {
            "tree": n_trees - 1,
            "n": len(rows),
            "miss": pytest.approx(mae),
        }
    assert n_trees == len(trees)


@pytest.mark.parametrize(("patience", "best"), [(1, 1), (2, 1), (3, 4), (4, 8)])
def test_early_stopping_selects_first_minimum_within_patience(patience, best):
    assert find_best_iteration([9, 5, 5 - 1e-15, 6, 4, 4, 7, 7, 0], patience) == best


def test_missing_feature_defaults_to_zero_and_id_is_not_a_feature(table):
    leaves = [leaf(1, 1.0), leaf(2, 9.0)]
    stumps = [[split(0, name, 0.5, 1, 2, 2), *leaves] for name in ("z", "listing_id")]
    assert table.select(
        Ensemble.from_nodes(stumps).score(table)
    ).distinct().collect() == [(2.0,)]


@pytest.mark.parametrize(
    "model",
    [
        pytest.param([], id="no trees"),
        pytest.param([[]], id="no nodes"),
        pytest.param([[None]], id="null node"),
        pytest.param([[leaf(1, 1.0)]], id="no root"),
        pytest.param([[leaf(0, 1.0), leaf(0, 2.0)]], id="repeated node"),
        pytest.param([[leaf(0, None)]], id="no leaf value"),
        pytest.param([[split(0, "a", None, 1, 1, 1), leaf(1, 1.0)]], id="no threshold"),
        pytest.param(
            [[split(0, "a", math.nan, 1, 1, 1), leaf(1, 1.0)]], id="NaN threshold"
        ),
        pytest.param([[split(0, "a", 1.0, 1, 2, 1), leaf(1, 1.0)]], id="missing child"),
        pytest.param(
            [[split(0, "a", 1.0, 1, 1, None), leaf(1, 1.0)]], id="no way for null"
        ),
        pytest.param([[split(0, "a", 1.0, 1, 0, 1), leaf(1, 1.0)]], id="cycle"),
    ],
)
def test_rejects_malformed_model(model):
    with pytest.raises(MalformedModelError):
        Ensemble.from_nodes(model)


def test_rejects_model_exceeding_node_limit(spark, trees):
    model_df = Ensemble.from_nodes(trees).to_table(spark)
    with settings(spark, {MAX_MODEL_NODES: 10}), pytest.raises(
        ValueError, match="exceeds"
    ):
        Ensemble.from_table(model_df)


def test_save_load_round_trip_preserves_scores(spark, trees, table, tmp_path):
    model = Ensemble.from_nodes(trees, ["unused", *FEATURES])
    model.save(spark, str(tmp_path))
    reloaded = Ensemble.load(spark, str(tmp_path))
    assert reloaded.features == model.features
    assert table.filter(model.score(table) != reloaded.score(table)).count() == 0


def test_registry_retains_history_and_selects_first_run_on_ties(spark, tmp_path):
    def make_run(value: float, mae: float) -> Run:
        return Run(
            f"leaf {value}",
            {"value": value},
            mae,
            Ensemble.from_nodes([[leaf(0, value)]]),
        )

    registry = ModelRegistry(spark, str(tmp_path))
    registry.record([make_run(1.0, 5.0)], "inputs")
    best = registry.record(
        [make_run(2.0, 9.0), make_run(3.0, 7.0), make_run(4.0, 7.0)], "inputs"
    )

    assert best.name == "leaf 3.0"
    assert registry.load().trees[0].leaf_value == [3.0]
    assert [registry.load(v).trees[0].leaf_value[0] for v in registry.versions()] == [
        1,
        2,
        3,
        4,
    ]
    logged_runs = collect_rows(registry.runs(), "model_version")
    assert [row["is_best"] for row in logged_runs] == [True, False, True, False]
    assert (logged_runs[2]["run_id"], logged_runs[2]["params"]) == (
        best.run_id,
        [("value", "3.0")],
    )


def test_interrupted_save_preserves_previous_best_model(spark, tmp_path, monkeypatch):
    def record_run(value: float) -> None:
        registry.record(
            [Run("leaf", {}, 1.0, Ensemble.from_nodes([[leaf(0, value)]]))], "inputs"
        )

    registry = ModelRegistry(spark, str(tmp_path))
    record_run(1.0)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Ensemble, "to_table")
        record_run(2.0)
    assert registry.load().trees[0].leaf_value == [1.0]
    with pytest.raises(MalformedModelError, match="half saved"):
        Ensemble.load(spark, str(tmp_path / "best_model"))


def test_single_indicator_model_scores_from_amenity_tokens(spark):
    model = Ensemble.from_nodes(
        [[split(0, "amenity_a", 0.5, 1, 2, 1), leaf(1, 1.0), leaf(2, 2.0)]]
    )
    rows = [(["a"], None), ([], None)]
    compact_df = create_small_df(
        spark, rows, "amenities array<string>, contract_type string"
    )
    wide_df = to_wide_format(compact_df.repartition(2), [], model.features)
    assert sorted(wide_df.select(model.score(wide_df)).collect()) == [(1.0,), (2.0,)]


@given(st.text())
def test_column_name_encoding_round_trips_regardless_of_case(feature):
    assert unquote(column_name(feature).upper().lower()) == feature


def make_noisy_rows(n: int = 600) -> list[tuple]:
    rng = random.Random(13)
    points = [(float(rng.randrange(10)), float(rng.randrange(10))) for _ in range(n)]
    return [(a * a / 5 + 4 * (b > 6) + rng.gauss(0, 1), a, b) for a, b in points]
