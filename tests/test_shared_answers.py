"""Tests that scoring shallow trees from shared split results exactly matches tree traversal."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rentloom.models import trees
from rentloom.models.ensemble import Ensemble
from tests.awkward_data import leaf, split
from tests.test_models import FEATURES, random_tree


@pytest.mark.parametrize("n_rows", [0, 1, 1003])
def test_only_deep_or_three_way_trees_fall_back_to_traversal(monkeypatch, n_rows):
    rng = random.Random(21)
    three_way_tree = [
        split(0, "a", 2, 1, 2, 3),
        leaf(1, 1.0),
        leaf(2, 2.0),
        leaf(3, 9.0),
    ]
    dag = [
        split(0, "a", 2, 1, 2, 2),
        split(1, "b", np.inf, 2, 3, 2),
        leaf(2, 1.0),
        leaf(3, 5.0),
    ]
    random_trees = [random_tree(rng, depth) for depth in (0, 8, 11, *[1, 2, 3] * 100)]
    model = Ensemble.from_nodes([three_way_tree, dag, *random_trees], FEATURES)
    values = [np.nan, -np.inf, 0, 1, 2, 2.5, 3, np.inf]
    columns = np.random.default_rng(22).choice(values, (len(FEATURES), n_rows))
    expected = [tree.predict(columns).tolist() for tree in model.trees]

    depths, predict = [], trees.Tree.predict
    monkeypatch.setattr(
        trees.Tree, "predict", lambda t, c: depths.append(t.depth) or predict(t, c)
    )
    assert [
        scores.tolist() for scores in trees.build_predictor(model.trees)(columns)
    ] == expected
    assert depths == [1, 11]
