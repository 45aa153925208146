"""Score new and updated listings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.plans.batches import BatchPricer
from rentloom.plans.feed import MESSAGE_VERSION, get_latest_messages
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.scratch import ScratchSpace, resolve_output_folder
from rentloom.sources.tables import Source, open_tables
from rentloom.streaming.runner import process_available_batches, read_stream

_PRICES_SCHEMA = """
    listing_id bigint, posted_at timestamp_ntz, message_id bigint,
    raw_score double, y_predicted double
"""


def stream_score_listings(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Score the latest message for each listing and upsert the result into the ``prices`` table.

    Reuses the preprocessing state in ``output_dir``, fitting it only if none exists. Versions are
    compared in the stored table rather than in streaming state, so a stale version never overwrites
    a newer one, however late it arrives.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_score_listings")
    tables = open_tables(spark, data)
    pricer = BatchPricer(tables, folder)
    prices = KeyedTable(
        spark, f"{folder}/prices", _PRICES_SCHEMA, ["listing_id"], MESSAGE_VERSION
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with ScratchSpace() as scratch:
            distances = pricer.distances(batch)
            prices.upsert(
                pricer.price(get_latest_messages(batch), distances, keep=["posted_at"])
            )
        scratch.release()

    process_available_batches(read_stream(tables, "listing_feed"), folder, write_batch)
    return prices.read().drop("posted_at")
