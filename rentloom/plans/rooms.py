"""Parse room counts and kitchen types from descriptions, repair the counts and audit both steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import descriptions
from rentloom.functions.descriptions import (
    DESCRIPTION_FIELDS,
    KITCHEN_FLAGS,
    ROOM_COUNTS,
)
from rentloom.functions.text import lower_or_empty
from rentloom.operators.aggregates import value_counts
from rentloom.operators.histograms import histogram
from rentloom.operators.profiling import aggregate_each, audit_rules
from rentloom.operators.sampling import sample_rows
from rentloom.operators.sizing import ensure_parallelism
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import (
    LISTING_KEY,
    Source,
    open_tables,
    union_splits,
    write_table,
)

# Flats with more rooms than this are flagged as outliers for review.
LARGE_FLAT_ROOMS = 5

# Values of ``num_other_rooms`` that are likely to be typos.
SUSPECT_OTHER_ROOMS = (8, 9)


def with_description_fields(listings: DataFrame) -> DataFrame:
    """Add the counts and flags parsed from ``description``, including ``says_single_room``."""
    text = F.col("_text")
    fields = {
        **descriptions.counts(text),
        **descriptions.kitchen_flags(text),
        "suitable_disabled": descriptions.accessibility_flag(text),
        "says_single_room": descriptions.says_single_room(text),
    }
    return (
        listings.withColumn("_text", lower_or_empty("description"))
        .withColumns(fields)
        .withColumn("kitchen_none", descriptions.no_kitchen_flag())
        .drop("_text")
    )


def with_repaired_rooms(parsed: DataFrame) -> DataFrame:
    """Impute missing room counts in three steps, and flag the steps applied to each row.

    A single room with no breakdown counts as a bedroom (``single_room``). A missing total is set to
    the breakdown sum (``total_filled``). A total with no breakdown is split into one living room
    and the rest as bedrooms (``parts_filled``). Other inconsistencies are left unchanged.
    """
    total, bedrooms, other_rooms = map(F.col, ROOM_COUNTS)
    single_room = F.col("single_room")
    parts_filled = F.col("parts_filled")
    repair_flags = {
        "total_filled": total.isNull(),
        "parts_filled": (total > 0) & (_room_breakdown_sum() == 0),
    }
    repaired_counts = {
        "total_rooms": F.coalesce(total, _room_breakdown_sum()),
        "num_bedrooms": F.when(parts_filled, total - 1).otherwise(bedrooms),
        "num_other_rooms": F.when(parts_filled, 1).otherwise(other_rooms),
    }
    return (
        parsed.withColumn("single_room", _is_single_room())
        .withColumn("num_bedrooms", F.when(single_room, 1).otherwise(bedrooms))
        .withColumns(repair_flags)
        .withColumns(repaired_counts)
    )


def broken_room_rules(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the unrepaired room counts and return one row per listing and violated rule."""
    total = F.col("total_rooms")
    breakdown_sum = _room_breakdown_sum()
    adjusted_sum = F.when(_is_single_room(), 1).otherwise(breakdown_sum)
    rules = {
        "unparsed_total": total.isNull() & F.isnotnull("description"),
        "mismatch": total != breakdown_sum,
        "parts_exceed": total < breakdown_sum,
        "large_flat": breakdown_sum > LARGE_FLAT_ROOMS,
        "many_others": F.col("num_other_rooms").isin(*SUSPECT_OTHER_ROOMS),
        "inconsistent": total != adjusted_sum,
        "no_breakdown": (total > 0) & (adjusted_sum == 0),
    }
    parsed = _ensure_description_fields(open_tables(spark, data).listings)
    return audit_rules(parsed, rules, "rule_name").select(
        *LISTING_KEY, "rule_name", *ROOM_COUNTS
    )


def parse_descriptions(spark: SparkSession, data: Source) -> DataFrame:
    """Parse rooms, bathrooms, kitchen types and accessibility from each listing's description."""
    return _ensure_description_fields(open_tables(spark, data).listings).select(
        *LISTING_KEY, *DESCRIPTION_FIELDS
    )


def repair_room_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Return each listing's room counts, with missing totals and breakdowns imputed."""
    repaired = with_repaired_rooms(
        _ensure_description_fields(open_tables(spark, data).listings)
    )
    return repaired.select(*LISTING_KEY, *ROOM_COUNTS)


def room_rule_audit(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the room-count rule violations for review, with their counts per split and rule."""
    folder = resolve_output_folder(spark, output_dir, "room_rule_audit")
    violations = write_table(
        broken_room_rules(spark, data), f"{folder}/broken_room_rules"
    )
    write_table(
        value_counts(violations, "split", "rule_name"), f"{folder}/room_rule_counts"
    )
    return violations


def room_repair_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Count the rows with inconsistent room counts and those changed by each repair, per split."""
    total = F.col("total_rooms")
    parsed = _ensure_description_fields(open_tables(spark, data).listings)
    repaired = with_repaired_rooms(
        parsed.withColumn("mismatch", F.when(total != _room_breakdown_sum(), total))
    )
    return repaired.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count("mismatch").alias("n_mismatch"),
        F.avg("mismatch").alias("mean_mismatch_total"),
        F.count_if("single_room").alias("n_single_room"),
        F.count_if("total_filled").alias("n_total_filled"),
        F.count_if("parts_filled").alias("n_parts_filled"),
        F.count_if(total != _room_breakdown_sum()).alias("n_still_inconsistent"),
    )


def sample_parsed_descriptions(
    spark: SparkSession, data: Source, n: int = 10, seed: int = 42
) -> DataFrame:
    """Return a random sample of training descriptions and their parsed fields, for a spot check."""
    sampled = sample_rows(open_tables(spark, data).train, "listing_id", n, seed)
    return with_description_fields(sampled).select(
        F.col("ordinal").alias("draw"), "listing_id", "description", *DESCRIPTION_FIELDS
    )


def kitchen_totals(spark: SparkSession, data: Source) -> DataFrame:
    """Count the listings of each kitchen type per split. A listing can have several types."""
    tables = open_tables(spark, data)
    aggregations = {
        flag: {"n": F.coalesce(F.sum(flag), F.lit(0))} for flag in KITCHEN_FLAGS
    }
    return union_splits(
        aggregate_each(
            _ensure_description_fields(tables.train), "kitchen_type", aggregations
        ),
        aggregate_each(
            _ensure_description_fields(tables.test), "kitchen_type", aggregations
        ),
    )


def room_count_histograms(
    spark: SparkSession, data: Source, bins: int = 15
) -> DataFrame:
    """Build histograms of the train split's total rooms, bedrooms and other rooms before repair."""
    return _build_room_histograms(
        _ensure_description_fields(open_tables(spark, data).train), bins
    )


def filled_room_histograms(
    spark: SparkSession, data: Source, bins: int = 10
) -> DataFrame:
    """Build histograms of the repaired room counts of test listings with a total but no breakdown.

    Use them to compare the distribution of imputed counts with that of the observed counts.
    """
    repaired = with_repaired_rooms(
        _ensure_description_fields(open_tables(spark, data).test)
    )
    imputed_counts = {
        name: F.when(F.col("parts_filled"), F.col(name)) for name in ROOM_COUNTS
    }
    return _build_room_histograms(repaired.withColumns(imputed_counts), bins)


def _build_room_histograms(parsed: DataFrame, bins: int) -> DataFrame:
    counts = parsed.unpivot([], ROOM_COUNTS, "column_name", "rooms")
    return histogram(counts, "rooms", bins, by=["column_name"])


def _ensure_description_fields(listings: DataFrame) -> DataFrame:
    """Add the description fields if absent; a materialized base table may already have them."""
    if {*DESCRIPTION_FIELDS, "says_single_room"} <= set(listings.columns):
        return listings
    return with_description_fields(ensure_parallelism(listings, "listing_id"))


def _room_breakdown_sum() -> Column:
    return F.col("num_bedrooms") + F.col("num_other_rooms")


def _is_single_room() -> Column:
    return F.col("says_single_room") & (_room_breakdown_sum() == 0)
