"""Monitor the listing feed for drift from the training data.

Each message is counted exactly once, however late it or its duplicates arrive. A watermark cannot
guarantee that, so the state retains every message ID; use the RocksDB state store, as
``build_session`` does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.amenities import canonical_tokens
from rentloom.functions.numeric import percent
from rentloom.operators.lookup import drop_null_rows
from rentloom.operators.profiling import aggregate_each
from rentloom.operators.sizing import ensure_parallelism
from rentloom.schema import LISTING_COLUMNS
from rentloom.sources import files
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.scratch import cached, resolve_output_folder
from rentloom.sources.tables import Source, open_tables, write_table
from rentloom.streaming.runner import process_available_batches, read_stream

# A key's message count increases monotonically, so it serves as the version column.
_VERSION_COLUMNS = ("n_messages",)


def stream_daily_missing_rates(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_missing_rates`` with each column's daily null rate and training baseline.

    Messages are grouped by posting date, falling back to the date received. A late message updates
    the rates for its original date.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_daily_missing_rates")
    tables = open_tables(spark, data)
    train_pct = tables.train.agg(
        *(
            percent(F.count_if(F.isnull(name)), F.count("*")).alias(name)
            for name in LISTING_COLUMNS
        )
    ).first()

    # Project each column to a null flag to avoid shuffling the full listing.
    null_flags = read_stream(tables, "listing_feed").select(
        "message_id",
        F.coalesce("posted_at", "received_at").cast("date").alias("posted_day"),
        *(F.isnull(name).alias(name) for name in LISTING_COLUMNS),
    )
    metrics = {
        name: {
            "n_messages": F.count("*"),
            "n_missing": F.count_if(name),
            "missing_pct": percent(F.count_if(name), F.count("*")),
            "train_pct": F.lit(train_pct[name]).cast("double"),
        }
        for name in LISTING_COLUMNS
    }
    rates = aggregate_each(
        _deduplicate_messages(null_flags), "column_name", metrics, by=["posted_day"]
    )

    keys = ["posted_day", "column_name"]
    rates_table = KeyedTable(
        spark, f"{folder}/daily_missing_rates", rates.schema, keys, _VERSION_COLUMNS
    )
    process_available_batches(
        rates, folder, lambda updates, _: rates_table.upsert(updates)
    )
    return rates_table.read()


def stream_unseen_categories(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Update ``unseen_categories`` with zones, contract types and amenities not seen in training.

    Messages are aggregated by category first, so the anti join against the training categories
    handles one row per category regardless of message volume. When the training data changes, the
    table is rebuilt from the accumulated counts.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_unseen_categories")
    tables = open_tables(spark, data)
    keys = ["kind", "category"]
    feed = read_stream(tables, "listing_feed")
    messages = feed.select("message_id", "zone", "contract_type", "other_features")
    counts = (
        _explode_categories(_deduplicate_messages(messages))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_messages"),
            F.min("message_id").alias("first_message_id"),
        )
    )
    feed_categories, unseen_categories = (
        KeyedTable(spark, f"{folder}/{name}", counts.schema, keys, _VERSION_COLUMNS)
        for name in ("feed_categories", "unseen_categories")
    )

    train_categories_path = f"{folder}/training_categories"
    fingerprint_path = f"{folder}/training_fingerprint.json"
    fingerprint = tables.fingerprint("train_raw")
    if files.try_read_json(spark, fingerprint_path) != fingerprint:
        files.write_json(spark, fingerprint_path, None)
        exploded_train = _explode_categories(
            ensure_parallelism(tables.train, "listing_id")
        )
        refreshed = write_table(
            exploded_train.select(*keys).distinct(), train_categories_path
        )
        if feed_categories.exists:
            unseen_categories.replace(
                feed_categories.read().join(refreshed, keys, "anti")
            )
        files.write_json(spark, fingerprint_path, fingerprint)
    train_categories = spark.read.parquet(train_categories_path)

    def write_batch(updates: DataFrame, _: int) -> None:
        with cached(updates):
            feed_categories.upsert(updates)
            unseen_categories.upsert(updates.join(train_categories, keys, "anti"))

    process_available_batches(counts, folder, write_batch)
    return unseen_categories.read()


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, keeping the first arrival.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated message would skew
    the shuffle and overload one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["message_id"]
    )


def _explode_categories(listings: DataFrame) -> DataFrame:
    """Explode each listing into one row per non-null zone, contract type and amenity token."""

    def to_struct(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("category"))

    attributes = F.array(
        to_struct("zone", F.col("zone")), to_struct("contract", F.col("contract_type"))
    )
    amenities = F.transform(
        canonical_tokens("other_features"), lambda t: to_struct("amenity", t)
    )
    return drop_null_rows(
        listings.select("*", F.inline(F.concat(attributes, amenities))), ["category"]
    )
