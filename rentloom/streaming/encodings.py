"""Incrementally update the zone encodings as labelled listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.encoding import (
    GROUP,
    MEAN,
    RATE,
    pool_rare_categories,
    compute_target_totals,
)
from rentloom.plans.zones import MIN_ZONE_LISTINGS, RARE_ZONE_GROUP
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import Source, open_tables
from rentloom.streaming.runner import process_available_batches, read_stream

_ENCODINGS_SCHEMA = (
    "zone_group string, n bigint, zone_encoded double, zone_rent_per_sqm double"
)


def stream_zone_encodings(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ``zone_encodings`` table after each micro-batch, without rereading listings.

    The stream keeps running totals for all zones and pools the rare ones only after aggregation.
    When a zone becomes frequent, its earlier listings therefore move out of the rare group too.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_zone_encodings")
    listings = read_stream(open_tables(spark, data), "train_raw")
    totals_stream = compute_target_totals(listings, "zone", "y", "square_meters")
    # A zone's listing count increases monotonically, so it serves as the version column.
    totals = KeyedTable(
        spark, f"{folder}/zone_totals", totals_stream.schema, ["zone"], ["n"]
    )
    encodings = KeyedTable(
        spark, f"{folder}/zone_encodings", _ENCODINGS_SCHEMA, ["zone_group"], ["n"]
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        totals.upsert(updates)
        pooled = pool_rare_categories(
            totals.read(), "zone", MIN_ZONE_LISTINGS, RARE_ZONE_GROUP
        )
        renames = {
            GROUP: "zone_group",
            "n": "n",
            MEAN: "zone_encoded",
            RATE: "zone_rent_per_sqm",
        }
        encodings.replace(pooled.select(*renames).withColumnsRenamed(renames))

    process_available_batches(totals_stream, folder, write_batch)
    return encodings.read()
