"""Feature drift between the current listings and the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.geocoding import build_place_lookup
from rentloom.operators.ordered import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from rentloom.parallel import map_concurrently
from rentloom.plans.availability import open_filtered_tables
from rentloom.plans.features import AMENITY_PREFIX, CONTRACT_PREFIX, NUMERIC_FEATURES
from rentloom.plans.feed import get_latest_messages
from rentloom.plans.locations import zone_distances
from rentloom.plans.preprocessor import Preprocessor, parse_and_store
from rentloom.schema import LISTING_COLUMNS
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import (
    LISTING_KEY,
    Source,
    is_train,
    create_small_df,
    union_splits,
)

_DATASETS = ("train", "feed")
_COUNTS_SCHEMA = "feature string, value double, train bigint, feed bigint"


def feature_drift_report(spark: SparkSession, data: Source) -> DataFrame:
    """Compare each feature's distribution in the feed's current listings with that in training.

    Both datasets are preprocessed as in production, with state fitted on training only. ``drift``
    is the exact Kolmogorov-Smirnov distance, from 0 to 1, or null if either dataset has no values.
    """
    tables = open_filtered_tables(spark, data)
    latest_listings = get_latest_messages(tables["listing_feed"]).select(
        "listing_id", *LISTING_COLUMNS
    )
    train, feed = map_concurrently(
        spark, parse_and_store, [tables.train, latest_listings]
    )
    combined = union_splits(train, feed)
    distances = zone_distances(combined, build_place_lookup(tables["gazetteer"]))
    prepared = materialize(
        Preprocessor.fit(train).apply(combined, distances, LISTING_KEY)
    )
    return _distances(_value_counts(prepared))


def _value_counts(prepared: DataFrame) -> DataFrame:
    """Count each dataset's rows by feature and value. A flag's zeros are derived from the totals."""
    count_exprs = F.count_if(is_train()).alias("train"), F.count_if(~is_train()).alias(
        "feed"
    )
    n_train, n_feed = prepared.agg(*count_exprs).first()
    numeric_values = prepared.unpivot(
        "split", NUMERIC_FEATURES, "feature", "value"
    ).dropna()
    amenities = F.transform(
        "amenities", lambda token: F.concat(F.lit(AMENITY_PREFIX), token)
    )
    active_flags = F.array_append(
        amenities, F.concat(F.lit(CONTRACT_PREFIX), "contract_type")
    )
    flags = prepared.select("split", F.explode(active_flags).alias("feature")).dropna()

    one_counts = flags.groupBy("feature", F.lit(1.0).alias("value")).agg(*count_exprs)
    zero_counts = one_counts.select(
        "feature", F.lit(0.0), n_train - F.col("train"), n_feed - F.col("feed")
    )
    # Placeholder rows keep all-null features in the report.
    placeholders = [(feature, None, 0, 0) for feature in NUMERIC_FEATURES]
    return (
        create_small_df(prepared.sparkSession, placeholders, _COUNTS_SCHEMA)
        .union(numeric_values.groupBy("feature", "value").agg(*count_exprs))
        .union(one_counts.union(zero_counts))
    )


def _distances(counts: DataFrame) -> DataFrame:
    cumulative = {
        f"{dataset}_below": RunningAggregate.total(F.col(dataset), PRECEDING_FRAME)
        for dataset in _DATASETS
    }
    totals = {
        f"n_{dataset}": RunningAggregate.total(F.col(dataset), UNBOUNDED_FRAME)
        for dataset in _DATASETS
    }
    train_cdf, feed_cdf = (
        F.try_divide(f"{dataset}_below", f"n_{dataset}") for dataset in _DATASETS
    )
    means = (
        F.sum(F.col("value") * F.try_divide(dataset, f"n_{dataset}")).alias(
            f"{dataset}_mean"
        )
        for dataset in _DATASETS
    )
    return (
        with_running_aggregates(counts, ["feature"], ["value"], **cumulative, **totals)
        .groupBy("feature", *totals)
        .agg(*means, F.max(F.abs(train_cdf - feed_cdf)).alias("drift"))
    )
