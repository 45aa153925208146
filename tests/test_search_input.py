"""Tests for single-pass vectorization of saved features for hyperparameter search."""

from __future__ import annotations
from rentloom.models.vectors import FeatureVectors


def test_table_without_features_produces_empty_vectors(spark):
    vectors = FeatureVectors.of_columns(spark.range(2).toDF("listing_id"))
    assert sorted(vectors.rows.collect()) == [(0, [], []), (1, [], [])]
