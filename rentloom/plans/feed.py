"""Upsert the feed of new and updated listings into the stored table of listings to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentloom.schema import LISTING_SCHEMA, FEED_SCHEMA, LISTING_ID
from rentloom.sources.keyed_table import KeyedTable, get_latest_per_key
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import Source, open_tables

# Version ordering columns. Both are null for an original listing, so any message supersedes it.
MESSAGE_VERSION = ("posted_at", "message_id")

_STATUS_FIELD = StructField("status", StringType())
_STORED_SCHEMA = StructType(
    [
        LISTING_ID,
        _STATUS_FIELD,
        FEED_SCHEMA["message_id"],
        FEED_SCHEMA["posted_at"],
        *LISTING_SCHEMA,
    ]
)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each listing."""
    return get_latest_per_key(feed, ["listing_id"], MESSAGE_VERSION)


def listings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/listings", _STORED_SCHEMA, ["listing_id"], MESSAGE_VERSION
    )


def merge_feed(target: KeyedTable, originals: DataFrame, feed: DataFrame) -> None:
    """Upsert the feed into ``target``, initializing it from ``originals`` if it does not exist.

    A stored row depends only on its message and on whether the listing is in ``originals``. The
    merge is therefore idempotent, and feed batches can be applied in any order.
    """
    if not target.exists:
        null_version = {
            name: F.lit(None).cast(FEED_SCHEMA[name].dataType)
            for name in MESSAGE_VERSION
        }
        initial_rows = originals.withColumns(
            {"status": F.lit("untouched"), **null_version}
        )
        target.replace(initial_rows.select(*_STORED_SCHEMA.names))

    original_ids = originals.select("listing_id", F.lit("updated").alias("status"))
    changes = get_latest_messages(feed).join(original_ids, "listing_id", "left")
    target.upsert(changes.fillna({"status": "inserted"}).select(*_STORED_SCHEMA.names))


def upsert_listing_feed(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into a stored copy of the test listings, and return that table.

    Each row holds a listing's latest version, with status 'untouched', 'updated' or 'inserted'.
    """
    tables = open_tables(spark, data)
    target = listings_table(
        spark, resolve_output_folder(spark, output_dir, "upsert_listing_feed")
    )
    merge_feed(target, tables.test, tables["listing_feed"])
    return target.read().drop("posted_at")
