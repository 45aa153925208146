"""Tests that feature vectors are built without a shuffle when the dictionary is small."""

from __future__ import annotations

from dataclasses import replace

from rentloom.limits import MAX_COLUMNS
from rentloom.plans.preparation import prepare
from rentloom.sources.tables import TEST, TRAIN
from tests.helpers import get_physical_plan, settings


def test_vectors_match_with_and_without_shuffle(spark, awkward_dir):
    prepared = prepare(spark, awkward_dir)
    unshuffled_df = prepared.vectors(TRAIN, TEST).rows
    with settings(spark, {MAX_COLUMNS: 0}):
        shuffled_df = prepared.vectors(TRAIN, TEST).rows
    assert "hashpartitioning" in get_physical_plan(shuffled_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(unshuffled_df)

    with_duplicates = replace(prepared, parsed=prepared.parsed.union(prepared.parsed))
    expected = sorted(map(repr, shuffled_df.collect()))
    for df in (unshuffled_df, with_duplicates.vectors(TRAIN, TEST).rows):
        assert sorted(map(repr, df.collect())) == expected
