"""Build and write model-ready features from raw train and test listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models.vectors import FeatureVectors
from rentloom.operators.geocoding import build_place_lookup
from rentloom.operators.lookup import Lookup
from rentloom.operators.profiling import aggregate_each
from rentloom.operators.sizing import ensure_parallelism
from rentloom.parallel import run_concurrently
from rentloom.plans.availability import open_filtered_tables
from rentloom.plans.features import NUMERIC_FEATURES, to_wide_format, with_interactions
from rentloom.plans.locations import DISTANCE, zone_distances
from rentloom.plans.preprocessor import Preprocessor, parse_and_store
from rentloom.plans.rooms import with_description_fields, with_repaired_rooms
from rentloom.plans.zones import fit_zones, with_zone_encodings
from rentloom.sources.csv_files import write_csv
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import (
    LISTING_KEY,
    TEST,
    TRAIN,
    Source,
    is_train,
    open_tables,
    union_splits,
)

# Features audited for missing values, mapped to their raw source columns.
FEATURE_SOURCES = {
    "is_available": "availability",
    "energy_efficiency_class_encoded": "energy_efficiency_class",
    "conditions_encoded": "conditions",
    "floor_num": "floor",
    "elevator_sign": "elevator",
    "num_bedrooms": "description",
    "condominium_fees": "condominium_fees",
    "square_meters": "square_meters",
    "zone_encoded": "zone",
    "distance_to_duomo_km": "zone",
}


@dataclass(frozen=True)
class PreparedListings:
    """Parsed listings and the fitted state needed to build compact, vector or wide features."""

    parsed: DataFrame
    preprocessor: Preprocessor
    distances: Lookup

    @cached_property
    def rows(self) -> DataFrame:
        """The keys, zones, rents and compact features."""
        keep_cols = ["zone", "y"]
        return self.preprocessor.apply(
            self.parsed, self.distances, LISTING_KEY, keep_cols, is_train()
        )

    def vectors(
        self, *splits: str, numeric: Sequence[str] = NUMERIC_FEATURES
    ) -> FeatureVectors:
        """Return the keys, rents and sparse feature vectors for the given splits."""
        rows = self.parsed.filter(F.col("split").isin(*splits))
        preprocessor = self.preprocessor
        return preprocessor.vectorize(
            rows, self.distances, LISTING_KEY, ["y"], is_train(), numeric
        )

    def wide(self, split: str, features: Sequence[str] | None = None) -> DataFrame:
        """Return a split's IDs, rents (train only) and ``features`` (default: all) in wide format."""
        keep_cols = ["listing_id", "y"] if split == TRAIN else ["listing_id"]
        rows = self.rows.filter(F.col("split") == split)
        return to_wide_format(
            rows,
            keep_cols,
            self.preprocessor.feature_names if features is None else features,
        )

    def write(
        self, split: str, folder: str, features: Sequence[str] | None = None
    ) -> str:
        """Write a split's wide features as CSV under ``folder`` and return the output path."""
        path = features_path(folder, split)
        write_csv(self.wide(split, features), path)
        return path


def features_path(folder: str, split: str) -> str:
    return f"{folder}/{split}_features"


def prepare(
    spark: SparkSession,
    data: Source,
    splits: Sequence[str] = (TRAIN, TEST),
    min_amenity_listings: int | None = None,
) -> PreparedListings:
    """Fit the preprocessor on the filtered training listings and prepare the given ``splits``.

    The amenity and contract type vocabularies are fitted on train and test together, so that both
    splits get the same feature columns.
    """
    tables = open_filtered_tables(spark, data)
    split_filter = F.col("split").isin(*splits)

    def parse_and_fit() -> tuple[DataFrame, Preprocessor]:
        train, test = run_concurrently(
            spark,
            lambda: parse_and_store(tables.train, only_to_fit=TRAIN not in splits),
            lambda: parse_and_store(tables.test, only_to_fit=TEST not in splits),
        )
        combined = union_splits(train, test)
        return combined, Preprocessor.fit(
            train, combined, TRAIN in splits, min_amenity_listings
        )

    def compute_distances() -> Lookup:
        return zone_distances(
            tables.listings.filter(split_filter),
            build_place_lookup(tables["gazetteer"]),
        )

    (parsed, preprocessor), distances = run_concurrently(
        spark, parse_and_fit, compute_distances
    )
    return PreparedListings(parsed.filter(split_filter), preprocessor, distances)


def preprocess_listings(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Filter, impute, parse and encode train and test listings into model features.

    Writes ``train_features`` and ``test_features`` as wide CSV, and ``zones_without_distance``
    for gazetteer maintenance. Returns the features in compact form.
    """
    folder = resolve_output_folder(spark, output_dir, "preprocess_listings")
    prepared = prepare(spark, data)
    unresolved = prepared.distances.rows.filter(F.isnull(DISTANCE)).select("zone")
    run_concurrently(
        spark,
        lambda: prepared.write(TRAIN, folder),
        lambda: prepared.write(TEST, folder),
        lambda: write_csv(unresolved, f"{folder}/zones_without_distance"),
    )
    return prepared.rows.drop("zone")


def interaction_features(spark: SparkSession, data: Source) -> DataFrame:
    """Return each listing's four size and location interaction terms used in model experiments."""
    tables = open_tables(spark, data)
    interaction_cols = (
        "bathrooms_x_sqm",
        "bathrooms_x_bedrooms",
        "zone_x_sqm",
        "zone_x_bathrooms",
    )
    parsed = with_repaired_rooms(
        with_description_fields(ensure_parallelism(tables.listings, "listing_id"))
    )
    encoded = with_zone_encodings(parsed, fit_zones(tables.train), is_train())
    return with_interactions(encoded, interaction_cols).select(
        *LISTING_KEY, *interaction_cols
    )


def feature_gap_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Compare the null counts of each raw column and its derived feature, per split.

    Null counts can increase, since unmapped text values and zones without coordinates yield null.
    """
    before_aggs = {
        feature: {
            "source_column": F.lit(source_col),
            "n_rows": F.count("*"),
            "missing_before": F.count_if(F.isnull(source_col)),
        }
        for feature, source_col in FEATURE_SOURCES.items()
    }
    after_aggs = {
        feature: {"missing_after": F.count_if(F.isnull(feature))}
        for feature in FEATURE_SOURCES
    }
    tables = open_tables(spark, data)
    raw = open_filtered_tables(spark, tables).listings
    prepared = prepare(spark, tables).rows
    return aggregate_each(raw, "feature", before_aggs, by=["split"]).join(
        aggregate_each(prepared, "feature", after_aggs, by=["split"]),
        ["split", "feature"],
    )
