"""Rental market reports on rents, energy scores and building fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.literals import ordinal_encode
from rentloom.operators.aggregates import (
    QUARTILES,
    group_summary,
    roll_up_counts,
    summarize_counts,
    value_counts,
)
from rentloom.operators.histograms import histogram
from rentloom.operators.lookup import Lookup, drop_null_rows
from rentloom.operators.ordered import rank_descending, top_k
from rentloom.operators.sizing import ensure_parallelism
from rentloom.operators.statistics import category_correlations, correlations
from rentloom.plans.imputation import (
    BUILDING_AMENITIES,
    ENERGY_CODE,
    ENERGY_SCORE,
    fit_energy,
    with_building_features,
    with_energy,
    with_energy_score,
)
from rentloom.sources.tables import Source, is_train, open_tables

# The contract types whose rents are compared: student, twelve-year and five-year leases.
COMPARED_CONTRACT_TYPES = (
    "rent | students (6 - 36 months)",
    "rent | 6+6",
    "rent | 3+2",
)

_BUILDING_FEATURES = ("elevator_sign", *BUILDING_AMENITIES)
_RENT_COLUMN_RENAMES = {"median": "median_rent", "mean": "mean_rent"}

# Accuracy for percentile_approx: the relative rank error per group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def rent_by_zone(spark: SparkSession, data: Source) -> DataFrame:
    """Return the median rent, mean rent and listing count per zone, sorted by zone."""
    rents = _summarize_rents(open_tables(spark, data).train, "zone")
    observations = F.col("n_rows").alias("observations")
    return rents.select("zone", *_RENT_COLUMN_RENAMES.values(), observations).orderBy(
        "zone"
    )


def approx_zone_rent_quartiles(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate each zone's rent quartiles in one pass, using a small quantile sketch per zone."""
    estimates = F.percentile_approx("y", list(QUARTILES.values()), _QUANTILE_ACCURACY)
    return (
        drop_null_rows(open_tables(spark, data).train, ["zone", "y"])
        .groupBy("zone")
        .agg(F.count("*").alias("n"), estimates.alias("quartiles"))
        .select(
            "zone",
            "n",
            *(F.get("quartiles", i).alias(q) for i, q in enumerate(QUARTILES)),
        )
    )


def rent_by_conditions(spark: SparkSession, data: Source) -> DataFrame:
    """Rank property conditions by median rent in descending order."""
    rents = _summarize_rents(open_tables(spark, data).train, "conditions").select(
        "conditions",
        *_RENT_COLUMN_RENAMES.values(),
        F.col("n_values").alias("num_listings"),
    )
    return rank_descending(rents, "median_rent", "conditions")


def rent_by_contract(spark: SparkSession, data: Source) -> DataFrame:
    """Return the mean training rent, non-null rent count and test row count per contract type."""
    return (
        drop_null_rows(open_tables(spark, data).listings, ["contract_type"])
        .groupBy("contract_type")
        .agg(
            F.avg("y").alias("average_rent"),
            F.count("y").alias("n_train"),
            F.count_if(~is_train()).alias("n_test"),
        )
    )


def top_zone_energy_rents(spark: SparkSession, data: Source, k: int = 10) -> DataFrame:
    """Return the median rent by condition for the ``k`` largest (zone, energy class) groups."""
    train = open_tables(spark, data).train
    keys = ["zone", "energy_code"]
    encoded = with_energy(drop_null_rows(train, ["zone"]), fit_energy(train))
    encoded = encoded.withColumnRenamed(ENERGY_CODE, "energy_code")
    group_counts = value_counts(encoded, *keys).withColumnRenamed("n", "group_rows")
    top_groups = Lookup.of(top_k(group_counts, k, F.desc("group_rows"), *keys), keys)

    group_cols = [*keys, "conditions", "ordinal", "group_rows"]
    return _summarize_rents(top_groups.attach(encoded), *group_cols).select(
        *group_cols, "median_rent"
    )


def rent_histogram(spark: SparkSession, data: Source, bins: int = 100) -> DataFrame:
    """Return a histogram of training rents, whose skew motivates the square-root target transform."""
    return histogram(open_tables(spark, data).train, "y", bins)


def rent_histogram_by_missingness(
    spark: SparkSession, data: Source, bins: int = 30
) -> DataFrame:
    """Return rent histograms grouped by whether availability is 'present' or 'missing'."""
    group = F.when(F.isnull("availability"), "missing").otherwise("present")
    train = open_tables(spark, data).train.withColumn("availability_group", group)
    return histogram(train, "y", bins, by=["availability_group"])


def rent_histogram_by_contract(
    spark: SparkSession, data: Source, bins: int = 10
) -> DataFrame:
    """Return a rent histogram for each of the ``COMPARED_CONTRACT_TYPES``."""
    is_compared = F.col("contract_type").isin(*COMPARED_CONTRACT_TYPES)
    train = open_tables(spark, data).train.filter(is_compared)
    return histogram(train, "y", bins, by=["contract_type"])


def energy_score_means(spark: SparkSession, data: Source) -> DataFrame:
    """Return the mean non-null energy score per condition and per zone, highest first."""
    scored = with_energy_score(open_tables(spark, data).train)
    unpivoted = scored.unpivot(
        ENERGY_SCORE, ["conditions", "zone"], "by_column", "category"
    )
    return (
        drop_null_rows(unpivoted, ["category"])
        .groupBy("by_column", "category")
        .agg(
            F.count(ENERGY_SCORE).alias("n_scored"),
            F.avg(ENERGY_SCORE).alias("mean_score"),
        )
        .orderBy("by_column", F.desc_nulls_last("mean_score"), "category")
    )


def energy_correlations(spark: SparkSession, data: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` numeric, condition and zone features by energy score correlation."""
    scored = with_energy_score(open_tables(spark, data).train)
    numeric_cols = [ENERGY_SCORE, "square_meters", "condominium_fees"]
    prefixes = {"conditions": "cond_", "zone": "zone_"}
    indicator_name = F.concat(
        ordinal_encode(F.col("by_column"), prefixes, "string"), "category"
    )

    feature_corrs = correlations(scored, ENERGY_SCORE, numeric_cols).select(
        "feature", "r"
    )
    indicator_corrs = category_correlations(scored, ENERGY_SCORE, list(prefixes))
    feature_corrs = feature_corrs.unionByName(
        indicator_corrs.select(indicator_name.alias("feature"), "r")
    )
    # Round so that floating-point noise does not break ties between equal correlations.
    top_features = top_k(
        drop_null_rows(feature_corrs, ["r"]), k, F.round("r", 10).desc(), "feature"
    )
    return top_features.select("feature", "ordinal", "r")


def fees_by_building(spark: SparkSession, data: Source) -> DataFrame:
    """Return median fees by elevator, concierge and garden, with and without central TV as a key."""
    buildings = drop_null_rows(_load_building_features(spark, data), ["elevator_sign"])
    counts = value_counts(buildings, *_BUILDING_FEATURES, "condominium_fees")
    keys = ["n_keys", *_BUILDING_FEATURES]
    exploded = counts.withColumn("n_keys", F.explode(F.lit([3, 4])))
    exploded = exploded.withColumn(
        "central_tv", F.when(F.col("n_keys") == 4, F.col("central_tv"))
    )
    rollup_counts = roll_up_counts(exploded, *keys, "condominium_fees")
    return summarize_counts(rollup_counts, keys, "condominium_fees").select(
        *keys, F.col("median").alias("median_fees"), F.col("n_rows").alias("n")
    )


def fee_correlations(spark: SparkSession, data: Source) -> DataFrame:
    """Correlate non-null building fees with elevator, concierge, central TV and garden."""
    feature_corrs = correlations(
        _load_building_features(spark, data), "condominium_fees", _BUILDING_FEATURES
    )
    return feature_corrs.withColumn("r", F.round("r", 4))


def _summarize_rents(train: DataFrame, *keys: str) -> DataFrame:
    return group_summary(drop_null_rows(train, keys), keys, "y").withColumnsRenamed(
        _RENT_COLUMN_RENAMES
    )


def _load_building_features(spark: SparkSession, data: Source) -> DataFrame:
    return with_building_features(
        ensure_parallelism(open_tables(spark, data).train, "listing_id")
    )
