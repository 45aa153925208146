"""One-hot encoding of lease contract types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.literals import ordinal_encode
from rentloom.operators.encoding import Vocabulary, one_hot
from rentloom.plans.features import (
    CONTRACT_PREFIX,
    contract_feature_names,
    to_wide_format,
)
from rentloom.sources.scratch import resolve_output_folder
from rentloom.sources.tables import LISTING_KEY, Source, open_tables, write_table


def fit_contract_types(listings: DataFrame) -> Vocabulary:
    return Vocabulary.fit(listings, F.col("contract_type"))


def encode_contract_types(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode contract types over the sorted values of train and test combined.

    The flags are returned as an array, and written as one column per type.
    """
    listings = open_tables(spark, data).listings
    categories = sorted(fit_contract_types(listings).by_frequency)
    folder = resolve_output_folder(spark, output_dir, "encode_contract_types")
    write_table(
        to_wide_format(listings, LISTING_KEY, contract_feature_names(categories)),
        f"{folder}/contract_flags",
    )

    contract_col = F.col("contract_type")
    index_by_type = {
        contract_type: index for index, contract_type in enumerate(categories)
    }
    return listings.select(
        *LISTING_KEY,
        F.concat(F.lit(CONTRACT_PREFIX), contract_col).alias("contract_feature"),
        ordinal_encode(contract_col, index_by_type).alias("contract_index"),
        one_hot(contract_col, categories).alias("contract_flags"),
    )
