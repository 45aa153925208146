"""Preprocessing state that is fitted on training listings and transforms listings into features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import codes
from rentloom.functions.amenities import canonical_tokens
from rentloom.functions.availability import is_available
from rentloom.functions.descriptions import DESCRIPTION_FIELDS
from rentloom.models.vectors import FeatureVectors
from rentloom.operators.aggregates import value_counts
from rentloom.operators.encoding import VALUE, TargetEncoder, Vocabulary
from rentloom.operators.fitted import (
    load_fitted,
    find_lookups,
    map_lookups,
    save_fitted,
)
from rentloom.operators.imputation import Imputer
from rentloom.operators.lookup import HotKeys, Lookup, drop_null_rows
from rentloom.operators.sizing import ensure_parallelism
from rentloom.operators.stored_lookup import KeyPruningFilter
from rentloom.parallel import run_concurrently
from rentloom.plans import imputation
from rentloom.plans.amenities import fit_amenities
from rentloom.plans.contract_types import fit_contract_types
from rentloom.plans.features import (
    AMENITY_PREFIX,
    COMPACT_COLUMNS,
    CONTRACT_PREFIX,
    MODEL_INTERACTIONS,
    NUMERIC_FEATURES,
    EXPERIMENTAL_INTERACTIONS,
    all_feature_names,
    feature_names_with_sort_keys,
    vectorize,
    with_interactions,
)
from rentloom.plans.rooms import with_description_fields, with_repaired_rooms
from rentloom.plans.zones import fit_zones, with_zone_encodings
from rentloom.sources.csv_files import write_csv
from rentloom.sources.scratch import checkpoint, materialize
from rentloom.sources.tables import create_small_df

# Number of most frequent zones to broadcast when the full zone lookups exceed the broadcast limit.
BUSIEST_ZONES = 1000


def parse_adverts(listings: DataFrame) -> DataFrame:
    """Replace the three free-text columns with their parsed fields. Requires no fitted state.

    This is by far the most expensive step per row, and it greatly reduces row size.
    """
    parsed = with_repaired_rooms(with_description_fields(listings))
    return parsed.select(
        *listings.drop("w", "availability", "description", "other_features").columns,
        is_available("availability").alias("is_available"),
        *(field for field in DESCRIPTION_FIELDS if field in COMPACT_COLUMNS),
        canonical_tokens("other_features").alias("amenities"),
    )


def parse_and_store(listings: DataFrame, only_to_fit: bool = False) -> DataFrame:
    """Materialize the output of :func:`parse_adverts` so that the fitting steps can reuse it.

    Fitting does not use descriptions, so ``only_to_fit`` skips reading that column.
    """
    listings = ensure_parallelism(listings, "listing_id")
    if only_to_fit:
        listings = listings.withColumn("description", F.lit(""))
    return materialize(parse_adverts(listings))


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputers, zone encodings and vocabularies.

    ``conditions_by_rent`` uses a listing's own rent (the target). It applies only to the training
    listings it was fitted on, and is not saved.
    """

    energy: Imputer
    conditions: Imputer
    conditions_by_rent: Imputer | None
    floor: Imputer
    fees: Imputer
    zones: TargetEncoder
    amenities: Vocabulary
    contract_types: Vocabulary

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        vocabulary_rows: DataFrame | None = None,
        for_training: bool = False,
        min_amenity_listings: int | None = None,
    ) -> Preprocessor:
        """Fit on parsed listings, running independent steps concurrently.

        The amenity and contract type vocabularies are fitted on ``vocabulary_rows`` if given. Set
        ``for_training`` if the training listings will also be transformed. ``min_amenity_listings``
        is the minimum count for an amenity to become a feature; it defaults to the session config.
        """
        spark = train.sparkSession
        vocabulary_rows = train if vocabulary_rows is None else vocabulary_rows

        def fit_energy_then_conditions() -> tuple[Imputer, Imputer, Imputer | None]:
            energy = imputation.fit_energy(train)
            encoded = imputation.with_energy(train, energy)
            by_mode, by_rent = run_concurrently(
                spark,
                lambda: imputation.fit_conditions_by_mode(encoded),
                lambda: (
                    imputation.fit_conditions_by_rent(encoded) if for_training else None
                ),
            )
            return (
                energy,
                by_mode,
                by_rent.or_else(by_mode.fallback) if for_training else None,
            )

        (energy, by_mode, by_rent), floor, fees, zones, amenities, contract_types = (
            run_concurrently(
                spark,
                fit_energy_then_conditions,
                lambda: imputation.fit_floor(train),
                lambda: imputation.fit_fees(train),
                lambda: fit_zones(train),
                lambda: fit_amenities(vocabulary_rows, min_amenity_listings),
                lambda: fit_contract_types(vocabulary_rows),
            )
        )
        return cls(
            energy, by_mode, by_rent, floor, fees, zones, amenities, contract_types
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        return load_fitted(spark, path, cls)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state and ``feature_names``. Loading requires no training data.

        The names are an ordered CSV for external consumers; a loaded preprocessor derives its own.
        """
        run_concurrently(
            spark,
            lambda: save_fitted(spark, replace(self, conditions_by_rent=None), path),
            lambda: write_csv(self._feature_list(spark), f"{path}/feature_names"),
        )

    @property
    def feature_names(self) -> list[str]:
        return all_feature_names(
            self.amenities.by_frequency, self.contract_types.by_frequency
        )

    def pruned_to(self, parsed: DataFrame) -> Preprocessor:
        """Return a copy with lookups too large to broadcast pruned to a materialized batch's keys."""
        get_key_filter = cache(lambda column: KeyPruningFilter.of(parsed, column))

        def prune_lookup(lookup: Lookup) -> Lookup:
            return (
                lookup
                if lookup.fits_broadcast
                else get_key_filter(lookup.keys[0]).prune(lookup)
            )

        def prune_vocabulary(vocabulary: Vocabulary, token_col: Column) -> Vocabulary:
            if vocabulary.fits_columns or vocabulary.counts.fits_broadcast:
                return vocabulary
            token_filter = KeyPruningFilter.of(
                parsed.select(token_col.alias(VALUE)), VALUE
            )
            return replace(vocabulary, counts=token_filter.prune(vocabulary.counts))

        return replace(
            map_lookups(
                replace(self, amenities=None, contract_types=None), prune_lookup
            ),
            amenities=prune_vocabulary(self.amenities, F.explode("amenities")),
            contract_types=prune_vocabulary(
                self.contract_types, F.col("contract_type")
            ),
        )

    def apply(
        self,
        parsed: DataFrame,
        distances: Lookup,
        row_key: Sequence[str],
        keep: Sequence[str] = (),
        is_training: Column | bool = False,
    ) -> DataFrame:
        """Transform parsed listings, returning the ``row_key``, ``keep`` and feature columns.

        ``distances`` must cover the listings' zones. ``is_training`` marks the rows that the
        preprocessor was fitted on. Listings are not shuffled if the lookups can be broadcast.
        """
        rows = self.amenities.known_tokens(parsed, "amenities", row_key)
        rows = self.contract_types.known_value(rows, "contract_type")
        return self._encode(rows, distances, is_training).select(
            *row_key, *keep, *COMPACT_COLUMNS
        )

    def vectorize(
        self,
        parsed: DataFrame,
        distances: Lookup,
        row_key: Sequence[str],
        keep: Sequence[str] = (),
        is_training: Column | bool = False,
        numeric: Sequence[str] = NUMERIC_FEATURES,
    ) -> FeatureVectors:
        """Like :meth:`apply`, but return sparse vectors. ``numeric`` may include experimental interactions."""
        rows = with_interactions(
            self._encode(parsed, distances, is_training), EXPERIMENTAL_INTERACTIONS
        )
        duplicate_keys = (
            parsed.groupBy(*row_key).agg(F.count("*").alias("_n")).filter("_n > 1")
        )
        vocabularies = self.amenities, self.contract_types
        return vectorize(
            rows, row_key, keep, *vocabularies, numeric, duplicate_keys.count() == 0
        )

    def _encode(
        self, rows: DataFrame, distances: Lookup, is_training: Column | bool
    ) -> DataFrame:
        can_broadcast = all(
            lookup.fits_broadcast for lookup in (distances, *find_lookups(self))
        )
        apply_lookups = self._look_up if can_broadcast else self._look_up_by_zone_size
        return apply_lookups(rows, distances, is_training)

    def _feature_list(self, spark: SparkSession) -> DataFrame:
        """Return :attr:`feature_names` as a sorted DataFrame, for vocabularies of any size."""
        numeric_rows = [
            (COMPACT_COLUMNS.index(name), 0, name) for name in NUMERIC_FEATURES
        ]
        names = create_small_df(
            spark, numeric_rows, "place int, rank long, feature string"
        )
        for column, prefix, vocabulary, rank in (
            ("amenities", AMENITY_PREFIX, self.amenities, -F.col("n")),
            ("contract_type", CONTRACT_PREFIX, self.contract_types, F.lit(0)),
        ):
            position = COMPACT_COLUMNS.index(column)
            names = names.union(
                feature_names_with_sort_keys(vocabulary, position, rank, prefix)
            )
        return names.orderBy(names.columns).select("feature")

    def _look_up_by_zone_size(
        self, rows: DataFrame, distances: Lookup, is_training: Column | bool
    ) -> DataFrame:
        """Apply lookups that are too large to broadcast because misspelt zones inflate cardinality.

        The most frequent zones cover nearly all listings but few lookup entries. Those entries
        are broadcast, and only listings in the long tail of zones go through shuffle joins.
        """
        zone_counts = checkpoint(value_counts(rows, "zone"))
        top_counts = (
            drop_null_rows(zone_counts, ["zone"])
            .orderBy(F.desc("n"), "zone")
            .limit(BUSIEST_ZONES)
        )
        top_zones = Lookup.of(
            top_counts.select("zone", F.lit(True).alias("_is_busy")), ["zone"]
        )
        if not top_zones.fits_broadcast:
            return self._look_up_shuffled(rows, zone_counts, distances, is_training)

        def filter_to_top_zones(lookup: Lookup) -> Lookup:
            if "zone" not in lookup.keys:
                return lookup
            entries = top_zones.attach(lookup.rows).filter("_is_busy").drop("_is_busy")
            return Lookup.of(entries, lookup.keys)

        top_rows = top_zones.attach(rows).filter("_is_busy")
        top_rows = map_lookups(self, filter_to_top_zones)._look_up(
            top_rows, filter_to_top_zones(distances), is_training
        )
        long_tail_dfs = (
            top_zones.attach(df).filter("_is_busy IS NULL")
            for df in (rows, zone_counts)
        )
        return top_rows.unionByName(
            self._look_up_shuffled(*long_tail_dfs, distances, is_training)
        )

    def _look_up_shuffled(
        self,
        rows: DataFrame,
        zone_counts: DataFrame,
        distances: Lookup,
        is_training: Column | bool,
    ) -> DataFrame:
        """Join all zone-level lookups in one shuffle. Only rows with missing values need more joins."""
        hot_zones = HotKeys.of_counts(zone_counts, ["zone"])

        def salt_lookup(lookup: Lookup) -> Lookup:
            # Skip rent-keyed lookups: a hot zone has one entry per rent, too many to replicate.
            should_salt = "zone" in lookup.keys and "y" not in lookup.keys
            return replace(lookup, hot_keys=hot_zones) if should_salt else lookup

        energy_lookup = self.energy.entries("zone")
        zone_lookup = salt_lookup(
            energy_lookup.merge(self.zones.entries).merge(distances)
        )
        joined = materialize(imputation.with_energy_score(zone_lookup.attach(rows)))

        imputers = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Imputer)
        }
        has_nulls = F.greatest(
            *(
                F.isnull(imputer.column)
                for imputer in imputers.values()
                if imputer.levels
            )
        )
        fallback_only = replace(
            self,
            **{name: replace(imputer, levels={}) for name, imputer in imputers.items()},
        )
        complete_rows = joined.filter(~has_nulls).drop(energy_lookup.rows.columns[-1])
        return fallback_only._look_up(
            complete_rows, distances, is_training
        ).unionByName(
            map_lookups(self, salt_lookup)._look_up(
                joined.filter(has_nulls), distances, is_training
            )
        )

    def _look_up(
        self, rows: DataFrame, distances: Lookup, is_training: Column | bool
    ) -> DataFrame:
        rows = imputation.with_energy(rows, self.energy)
        if self.conditions_by_rent is not None:
            rows = self.conditions_by_rent.apply(rows, where=is_training)
        rows = self.conditions.apply(rows)
        rows = rows.withColumn("conditions_encoded", codes.condition_code("conditions"))
        rows = imputation.with_floor_features(self.floor.apply(rows))
        rows = with_zone_encodings(self.fees.apply(rows), self.zones, is_training)
        return with_interactions(distances.ensure_attached(rows), MODEL_INTERACTIONS)
