"""Impute missing values for energy class, condition, floor and building fees.

Every statistic is fitted on training listings only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import codes
from rentloom.functions.amenities import amenity_flag
from rentloom.functions.numeric import safe_multiply, round_clip
from rentloom.operators import imputation
from rentloom.operators.aggregates import group_mode
from rentloom.operators.imputation import Imputer
from rentloom.operators.sizing import ensure_parallelism
from rentloom.parallel import run_concurrently
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import LISTING_KEY, Source, is_train, open_tables

ENERGY_SCORE = "energy_class_num"
ENERGY_CODE = "energy_efficiency_class_encoded"

# The score of class d, the midpoint of the scale.
DEFAULT_ENERGY_SCORE = 4.0

# The amenities that drive building fees, keyed by indicator column name.
BUILDING_AMENITIES = {
    "concierge": "full day concierge",
    "central_tv": "centralized tv system",
    "shared_garden": "shared garden",
}

# Grouping keys that define a building type for fee imputation.
FEE_KEYS = ("elevator_sign", "concierge", "shared_garden")

_CONDITION_KEYS = ("zone", ENERGY_CODE)


def with_energy_score(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        ENERGY_SCORE, codes.energy_score("energy_efficiency_class")
    )


def fit_energy(train: DataFrame) -> Imputer:
    return imputation.fit_hierarchical_mean(
        with_energy_score(train),
        ENERGY_SCORE,
        ["conditions", "zone"],
        DEFAULT_ENERGY_SCORE,
    )


def with_energy(
    listings: DataFrame, imputer: Imputer, source_column: str | None = None
) -> DataFrame:
    """Add the imputed energy score and its integer code. Must run before imputing conditions."""
    scores = codes.ENERGY_SCORES.values()
    code = round_clip(F.col(ENERGY_SCORE), min(scores), max(scores))
    return imputer.apply(with_energy_score(listings), source_column).withColumn(
        ENERGY_CODE, code
    )


def fit_conditions_by_mode(train_with_energy: DataFrame) -> Imputer:
    return imputation.fit_group_mode(train_with_energy, "conditions", _CONDITION_KEYS)


def fit_conditions_by_rent(train_with_energy: DataFrame) -> Imputer:
    return imputation.fit_nearest_median(
        train_with_energy, "conditions", _CONDITION_KEYS, "y"
    )


def fit_floor(train: DataFrame) -> Imputer:
    return imputation.fit_group_mode(
        train, "floor", ["zone", "elevator"], keep_empty_groups=True
    )


def fit_fees(train: DataFrame) -> Imputer:
    return imputation.fit_overall_median(train, "condominium_fees")


def with_floor_features(listings: DataFrame) -> DataFrame:
    """Add ``floor_num``, ``elevator_sign`` and their product, ``floor_effect``."""
    return listings.withColumns(
        {
            "floor_num": codes.floor_level("floor"),
            "elevator_sign": codes.elevator_sign("elevator"),
        }
    ).withColumn(
        "floor_effect", safe_multiply(F.col("floor_num"), F.col("elevator_sign"))
    )


def with_building_features(listings: DataFrame) -> DataFrame:
    """Add ``elevator_sign`` and a flag for each amenity that drives building fees."""
    flags = {
        column: amenity_flag("other_features", amenity)
        for column, amenity in BUILDING_AMENITIES.items()
    }
    return listings.withColumns(
        {"elevator_sign": codes.elevator_sign("elevator"), **flags}
    )


def impute_energy_class(spark: SparkSession, data: Source) -> DataFrame:
    """Score energy classes; impute nulls with the mean by condition, then by zone, then class d."""
    tables = open_tables(spark, data)
    imputed = with_energy(tables.listings, fit_energy(tables.train), "filled_from")
    return imputed.select(*LISTING_KEY, ENERGY_SCORE, ENERGY_CODE, "filled_from")


def impute_conditions_by_rent(spark: SparkSession, data: Source) -> DataFrame:
    """Impute missing conditions in the training listings from each listing's rent.

    Uses the condition with the nearest median rent within the listing's zone and energy class.
    Falls back to the overall mode if there is no rent or no median to compare it with.
    """
    train = open_tables(spark, data).train
    train_with_energy = with_energy(train, fit_energy(train))
    imputer, overall_mode = run_concurrently(
        spark,
        lambda: fit_conditions_by_rent(train_with_energy),
        lambda: group_mode(train, [], "conditions").first()["conditions"],
    )
    return _select_conditions(
        imputer.or_else(overall_mode).apply(train_with_energy, "filled_from")
    )


def impute_conditions_by_mode(spark: SparkSession, data: Source) -> DataFrame:
    """Impute missing conditions in the test listings with the mode by zone and energy class."""
    tables = open_tables(spark, data)
    energy_imputer = fit_energy(tables.train)
    mode_imputer = fit_conditions_by_mode(with_energy(tables.train, energy_imputer))
    return _select_conditions(
        mode_imputer.apply(with_energy(tables.test, energy_imputer), "filled_from")
    )


def impute_floor(spark: SparkSession, data: Source) -> DataFrame:
    """Impute floors with the mode by zone and elevator, and derive the numeric floor features."""
    tables = open_tables(spark, data)
    imputed = with_floor_features(
        fit_floor(tables.train).apply(tables.listings, "filled_from")
    )
    return imputed.select(
        *LISTING_KEY,
        "floor",
        "filled_from",
        "floor_num",
        "elevator_sign",
        "floor_effect",
    )


def impute_fees_global_median(spark: SparkSession, data: Source) -> DataFrame:
    """Impute building fees with the overall training median, matching the model's features."""
    tables = open_tables(spark, data)
    flagged = tables.listings.withColumn("was_missing", F.isnull("condominium_fees"))
    imputed = fit_fees(tables.train).apply(flagged)
    return imputed.select(*LISTING_KEY, "condominium_fees", "was_missing")


def impute_fees_by_building(spark: SparkSession, data: Source) -> DataFrame:
    """Impute fees with the median by elevator, concierge and garden, or else the overall median."""
    buildings = with_building_features(
        ensure_parallelism(open_tables(spark, data).listings, "listing_id")
    )
    buildings = materialize(
        buildings.select(*LISTING_KEY, *FEE_KEYS, "condominium_fees")
    )
    train = buildings.filter(is_train())
    imputer = imputation.fit_group_median(train, "condominium_fees", FEE_KEYS)
    imputed = imputer.apply(buildings, "filled_from")
    return imputed.select(*LISTING_KEY, "condominium_fees", "filled_from")


def _select_conditions(imputed: DataFrame) -> DataFrame:
    code = codes.condition_code("conditions").alias("conditions_encoded")
    return imputed.select("listing_id", "conditions", code, "filled_from")
