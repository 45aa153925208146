"""Tests that batch cost scales with the keys in the batch, not the size of the saved state."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentloom.limits import KEY_FILTER_WORDS, LOOKUP_BUCKET_BYTES
from rentloom.operators.key_filter import BloomFilter
from rentloom.operators.lookup import Lookup
from rentloom.operators.stored_lookup import KeyPruningFilter, read_lookup, write_lookup
from rentloom.plans import batches
from rentloom.sources.tables import create_small_df
from rentloom.streaming.scoring import stream_score_listings
from tests.awkward_data import MODEL
from tests.helpers import (
    numbered,
    settings,
    write_tables,
)


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(1 << 20, 1000 + 1000), (10, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, max_words, most_passing
):
    df = spark.range(100_000)
    with settings(spark, {KEY_FILTER_WORDS: max_words}):
        bloom = BloomFilter.of(df.filter("id % 100 = 0"), ["id"], 1000)
    n_keys, n_passing = (
        bloom.passing(df).selectExpr("count_if(id % 100 = 0)", "count(*)").first()
    )
    assert (
        n_keys == 1000
        and n_passing <= most_passing
        and bloom.words.count() <= max_words
    )
    assert bloom.stopped(df).count() == 100_000 - n_passing


def test_stored_lookup_reads_only_required_buckets(spark, tmp_path):
    lookup_df = spark.range(5000).selectExpr(
        "string(id div 2) AS zone", "id % 2 AS lift", "id"
    )
    with settings(spark, {LOOKUP_BUCKET_BYTES: 20_000}):
        layout = write_lookup(
            Lookup.of(lookup_df, ["zone", "lift"]), str(tmp_path / "lookup")
        )
    stored_lookup = read_lookup(spark, str(tmp_path / "lookup"), **layout)
    assert (
        layout["n_buckets"] == 16 and stored_lookup.rows.exceptAll(lookup_df).isEmpty()
    )

    keys = [("7", 1), ("9", 0), ("new", 0), (None, 0)]
    batch_df = create_small_df(spark, keys, "zone string, lift long")
    key_filter = KeyPruningFilter.of(batch_df, "zone")
    for bucket in set(range(16)) - {bucket % 16 for bucket in key_filter.buckets}:
        for part_file in tmp_path.glob(f"lookup/*={bucket}/part-*"):
            part_file.write_text("deliberately corrupted for the test")
    assert set(
        key_filter.prune(stored_lookup).attach(batch_df).select("zone", "id").collect()
    ) == {
        ("7", 15),
        ("9", 18),
        ("new", None),
        (None, None),
    }


def test_backfill_reprocesses_only_months_with_changed_input(spark, tmp_path):
    def run_backfill(**tables) -> dict:
        if tables:
            write_tables(tmp_path / "data", saved_model=MODEL, **tables)
        prices = batches.backfill_feed_prices(
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
        return dict(prices.select("message_id", F.input_file_name()).collect())

    timestamps = [datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 2, 1)]
    feed = [
        {"message_id": i, "listing_id": 1, "received_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    paths = run_backfill(listing_feed=feed)
    assert (
        "2024-01-01" in paths[0]
        and "2024-02-01" in paths[1]
        and run_backfill() == paths
    )
    (rewritten_path,) = run_backfill(listing_feed=feed[1:]).values()
    assert "2024-02-01" in rewritten_path and rewritten_path != paths[1]
