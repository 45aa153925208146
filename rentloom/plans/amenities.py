"""Amenity jobs and reports, from raw listing entries to the model's binary features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import amenities
from rentloom.limits import MIN_AMENITY_LISTINGS
from rentloom.operators.aggregates import value_counts
from rentloom.operators.encoding import Vocabulary
from rentloom.operators.ordered import top_k
from rentloom.operators.sizing import checkpoint_and_measure, ensure_parallelism
from rentloom.plans.features import amenity_feature_names, to_wide_format
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import LISTING_KEY, Source, open_tables, write_table


def fit_amenities(
    tokenized_df: DataFrame, min_listings: int | None = None
) -> Vocabulary:
    min_listings = min_listings or MIN_AMENITY_LISTINGS.of(tokenized_df.sparkSession)
    return Vocabulary.fit(tokenized_df, F.explode("amenities"), min_listings)


def encode_amenities(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each listing's frequent amenities and write 0/1 columns, most frequent first."""
    listings_df = ensure_parallelism(open_tables(spark, data).listings, "listing_id")
    tokens = amenities.canonical_tokens("other_features").alias("amenities")
    tokenized_df = materialize(listings_df.select(*LISTING_KEY, tokens))
    vocabulary = fit_amenities(tokenized_df)

    flags_df = to_wide_format(
        tokenized_df, LISTING_KEY, amenity_feature_names(vocabulary.by_frequency)
    )
    write_table(
        flags_df,
        f"{resolve_output_folder(spark, output_dir, 'encode_amenities')}/amenity_flags",
    )
    in_vocabulary_df = vocabulary.known_tokens(tokenized_df, "amenities", LISTING_KEY)
    return in_vocabulary_df.withColumn("n_amenities", F.size("amenities"))


def amenity_raw_top_pieces(spark: SparkSession, data: Source, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent raw entries, with the total number of distinct entries."""
    counts = checkpoint_and_measure(_count_tokens(spark, data, amenities.raw_pieces))
    return top_k(counts.rows, k, F.desc("n"), "token").select(
        F.col("token").alias("piece"),
        "ordinal",
        "n",
        F.lit(counts.n_rows).cast("long").alias("n_pieces"),
    )


def amenity_unfused_frequencies(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per cleaned entry after splitting concatenated window and exposure entries."""
    return _count_tokens(spark, data, amenities.unfused_tokens)


def amenity_direction_frequencies(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per cleaned entry, with exposure text normalized to compass directions."""
    return _count_tokens(spark, data, amenities.direction_tokens)


def amenity_vocabulary(spark: SparkSession, data: Source) -> DataFrame:
    """Count listings per canonical token, most frequent first, and flag those used as features."""
    counts_df = _count_tokens(spark, data, amenities.canonical_tokens)
    is_frequent = F.col("n") >= MIN_AMENITY_LISTINGS.of(spark)
    return counts_df.withColumn("kept", is_frequent).orderBy(F.desc("n"), "token")


def amenities_per_listing(spark: SparkSession, data: Source) -> DataFrame:
    """Count the listings by their number of distinct raw entries."""
    n_entries = F.size(amenities.raw_pieces("other_features")).alias("n_pieces")
    return value_counts(open_tables(spark, data).listings, n_entries)


def _count_tokens(
    spark: SparkSession, data: Source, tokenize: Callable[[str], Column]
) -> DataFrame:
    listings_df = ensure_parallelism(open_tables(spark, data).listings, "listing_id")
    tokens_df = listings_df.select(F.explode(tokenize("other_features")).alias("token"))
    return value_counts(tokens_df, "token")
