"""Predict listing prices in batches, at a cost that scales with batch size, not state size."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models.ensemble import Ensemble
from rentloom.operators.fitted import is_saved, find_lookups
from rentloom.operators.geocoding import build_place_lookup
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.stored_lookup import KeyPruningFilter
from rentloom.parallel import run_concurrently
from rentloom.plans.locations import DISTANCE, zone_distances
from rentloom.plans.preprocessor import Preprocessor, parse_adverts
from rentloom.plans.pricing import price_compact
from rentloom.plans.serving import MESSAGE_KEY, fit_and_save_state, state_path
from rentloom.sources import files
from rentloom.sources.scratch import (
    ScratchSpace,
    checkpoint,
    materialize,
    resolve_output_folder,
)
from rentloom.sources.tables import (
    Source,
    Tables,
    open_tables,
    create_small_df,
    write_table,
)

_MESSAGE_PRICES_SCHEMA = (
    "message_id bigint, listing_id bigint, raw_score double, y_predicted double"
)


class BatchPricer:
    """Score batches using the saved model and the preprocessing state in ``base_dir``.

    The state is fitted and saved if missing. Zone distances are cached in the same directory, keyed
    by the gazetteer's fingerprint.
    """

    def __init__(self, tables: Tables, base_dir: str):
        spark = self._spark = tables.spark

        def load_or_fit_state() -> Preprocessor:
            if not is_saved(spark, state_path(base_dir)):
                fit_and_save_state(spark, tables, base_dir)
            return Preprocessor.load(spark, state_path(base_dir))

        self._model, self._state, self._places = run_concurrently(
            spark,
            lambda: Ensemble.from_table(tables["saved_model"]),
            load_or_fit_state,
            lambda: build_place_lookup(tables["gazetteer"]),
        )
        gazetteer_hash = hashlib.sha256(
            tables.fingerprint("gazetteer").encode()
        ).hexdigest()
        self._distances_dir = f"{base_dir}/zone_distances/{gazetteer_hash[:16]}"

    def price(
        self, messages_df: DataFrame, distances: Lookup, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score messages that are already deduplicated.

        Returns the message key, the ``keep`` columns, ``raw_score`` and ``y_predicted``.
        """
        parsed_df, state = parse_adverts(messages_df), self._state
        if not all(
            lookup.fits_broadcast for lookup in (distances, *find_lookups(state))
        ):
            parsed_df = materialize(parsed_df)
            state = state.pruned_to(parsed_df)
        predictions_df = price_compact(
            state.apply(parsed_df, distances, MESSAGE_KEY, keep), self._model
        )
        return predictions_df.select(*MESSAGE_KEY, *keep, "raw_score", "y_predicted")

    def distances(self, messages_df: DataFrame) -> Lookup:
        """Return a distance lookup for the messages' zones, geocoding only uncached zones."""
        if not files.exists(self._spark, self._distances_dir):
            return self._geocoded(messages_df)
        zones_df = checkpoint(
            drop_null_rows(messages_df.select("zone"), ["zone"]).distinct()
        )
        reader = self._spark.read.schema(f"zone string, {DISTANCE} double")
        cached_df = KeyPruningFilter.of(zones_df, "zone").values.passing(
            reader.parquet(self._distances_dir)
        )
        cached_lookup = Lookup.of(cached_df.distinct(), ["zone"])
        new_zones_df = checkpoint(
            zones_df.join(cached_lookup.rows, "zone", "left_anti")
        )
        if new_zones_df.isEmpty():
            return cached_lookup
        new_lookup = self._geocoded(new_zones_df)
        return Lookup(
            cached_lookup.rows.unionByName(new_lookup.rows),
            cached_lookup.keys,
            cached_lookup.n_bytes + new_lookup.n_bytes,
        )

    def _geocoded(self, zones_df: DataFrame) -> Lookup:
        distances = zone_distances(zones_df, self._places)
        distances.rows.write.parquet(self._distances_dir, mode="append")
        return distances


def backfill_feed_prices(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill price predictions for all feed messages, one received month at a time.

    Each month is a partition of ``message_prices`` and reads only the saved lookup entries for its
    zones. Months already completed with the same inputs are skipped, so an interrupted run resumes.
    """
    base_dir = resolve_output_folder(spark, output_dir, "backfill_feed_prices")
    tables = open_tables(spark, data)
    pricer = BatchPricer(tables, base_dir)
    feed_df = tables["listing_feed"]
    fingerprints = [
        tables.fingerprint(name)
        for name in ("listing_feed", "gazetteer", "saved_model")
    ]

    def backfill_month(month: date) -> str:
        path = f"{base_dir}/message_prices/received_month={month}"
        if files.try_read_json(spark, f"{path}/_inputs.json") != fingerprints:
            start, end = (
                F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1)
            )
            batch_df = feed_df.filter(
                (F.col("received_at") >= start) & (F.col("received_at") < end)
            )
            with ScratchSpace() as scratch:
                write_table(
                    pricer.price(batch_df.distinct(), pricer.distances(batch_df)), path
                )
            scratch.release()
            files.write_json(spark, f"{path}/_inputs.json", fingerprints)
        return path

    months_df = feed_df.select(
        F.trunc(F.col("received_at").cast("date"), "month")
    ).distinct()
    paths = [backfill_month(month) for (month,) in sorted(months_df.collect())]
    schema = f"{_MESSAGE_PRICES_SCHEMA}, received_month date"
    if not paths:
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", f"{base_dir}/message_prices")
        .parquet(*paths)
    )
