"""Encode prepared listings as sparse vectors over all amenities, including rare ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.limits import MIN_AMENITY_LISTINGS
from rentloom.models.vectors import INDICES, VALUES, FeatureDictionary, FeatureVectors
from rentloom.parallel import run_concurrently
from rentloom.plans.preparation import prepare
from rentloom.sources import files
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import LISTING_KEY, TEST, TRAIN, Source, write_table

_FREQUENT_FEATURE_COUNT_FILE = "n_frequent_features.json"


def sparse_feature_vectors(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each prepared listing as a sparse vector, along with a dictionary of feature indices.

    :func:`load_vectors` reads the ``feature_vectors`` and the ``feature_dictionary`` back for
    training. Returns each listing's non-zero indices and values, and the indices of missing values.
    """
    folder = resolve_output_folder(spark, output_dir, "sparse_feature_vectors")
    prepared = prepare(spark, data, min_amenity_listings=1)
    vectors = prepared.vectors(TRAIN, TEST)
    amenity_counts = prepared.preprocessor.amenities.counts.rows
    # Clear the commit marker first so an interruption can't pair new vectors with a stale dictionary.
    files.write_json(spark, f"{folder}/{_FREQUENT_FEATURE_COUNT_FILE}", None)
    n_rare, *_ = run_concurrently(
        spark,
        amenity_counts.filter(F.col("n") < MIN_AMENITY_LISTINGS.of(spark)).count,
        lambda: write_table(vectors.rows, f"{folder}/feature_vectors"),
        lambda: write_table(
            vectors.dictionary.entries.rows, f"{folder}/feature_dictionary"
        ),
    )
    files.write_json(
        spark,
        f"{folder}/{_FREQUENT_FEATURE_COUNT_FILE}",
        vectors.dictionary.size - n_rare,
    )

    saved_vectors = load_vectors(spark, folder)
    entries = F.arrays_zip(INDICES, VALUES)
    non_missing = F.filter(entries, lambda entry: ~F.isnan(entry[VALUES]))
    return saved_vectors.rows.select(
        *LISTING_KEY,
        F.lit(saved_vectors.dictionary.size).alias("n_features"),
        *(non_missing[name].alias(name) for name in (INDICES, VALUES)),
        F.filter(entries, lambda entry: F.isnan(entry[VALUES]))[INDICES].alias(
            "missing_indices"
        ),
    )


def load_vectors(
    spark: SparkSession, folder: str, only_frequent: bool = False
) -> FeatureVectors:
    """Load the saved vectors with their keys and rents, optionally dropping rare amenities."""
    n_frequent = files.try_read_json(spark, f"{folder}/{_FREQUENT_FEATURE_COUNT_FILE}")
    if n_frequent is None:
        raise FileNotFoundError(f"{folder} holds no completely written vectors")
    dictionary = FeatureDictionary.of(
        spark.read.parquet(f"{folder}/feature_dictionary")
    )
    vectors = FeatureVectors(
        spark.read.parquet(f"{folder}/feature_vectors"), dictionary
    )
    return vectors.cut_to(n_frequent) if only_frequent else vectors
