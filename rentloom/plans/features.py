"""The model's features and their three formats.

Prepared listings are *compact*: amenities are stored as an array and the contract type as a
string. Written features are *wide*: each amenity and contract type has a 0/1 column. Models are
trained on sparse *vectors*, which need no indicator columns and so scale to any vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.descriptions import KITCHEN_FLAGS
from rentloom.functions.numeric import safe_multiply
from rentloom.models.columns import column_name
from rentloom.models.vectors import FeatureDictionary, FeatureVectors
from rentloom.operators.encoding import VALUE, Vocabulary, with_indicators
from rentloom.operators.ordered import with_row_number
from rentloom.sources.tables import create_small_df

AMENITY_PREFIX = "amenity_"
CONTRACT_PREFIX = "contract_"

COMPACT_COLUMNS = (
    "square_meters",
    "condominium_fees",
    "is_available",
    "energy_efficiency_class_encoded",
    "conditions_encoded",
    "floor_num",
    "elevator_sign",
    "floor_effect",
    "num_bedrooms",
    "num_other_rooms",
    "num_bathrooms",
    *KITCHEN_FLAGS,
    "suitable_disabled",
    "amenities",
    "zone_encoded",
    "zone_rent_per_sqm",
    "contract_type",
    "distance_to_duomo_km",
    "bathrooms_x_bedrooms",
    "zone_x_sqm",
)
NUMERIC_FEATURES = tuple(
    c for c in COMPACT_COLUMNS if c not in ("amenities", "contract_type")
)

# Interaction features used by the model, and those used only in experiments.
MODEL_INTERACTIONS = ("bathrooms_x_bedrooms", "zone_x_sqm")
EXPERIMENTAL_INTERACTIONS = ("bathrooms_x_sqm", "zone_x_bathrooms")


def with_interactions(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the named size and location interaction features. A null input yields null."""
    bathrooms, area, zone = map(
        F.col, ("num_bathrooms", "square_meters", "zone_encoded")
    )
    interactions = {
        "bathrooms_x_bedrooms": bathrooms.cast("long") * F.col("num_bedrooms"),
        "zone_x_sqm": safe_multiply(zone, area),
        "bathrooms_x_sqm": safe_multiply(bathrooms, area),
        "zone_x_bathrooms": safe_multiply(zone, bathrooms),
    }
    return df.withColumns({name: interactions[name] for name in names})


def amenity_feature_names(tokens: Iterable[str]) -> list[str]:
    return [AMENITY_PREFIX + token for token in tokens]


def contract_feature_names(contract_types: Iterable[str]) -> list[str]:
    return [CONTRACT_PREFIX + contract_type for contract_type in sorted(contract_types)]


def all_feature_names(
    tokens: Iterable[str], contract_types: Iterable[str]
) -> list[str]:
    """Return all feature names in output column order."""
    expanded_names = {
        "amenities": amenity_feature_names(tokens),
        "contract_type": contract_feature_names(contract_types),
    }
    return [
        name
        for column in COMPACT_COLUMNS
        for name in expanded_names.get(column, [column])
    ]


def to_wide_format(
    compact: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` followed by one column per feature. Unknown features are set to 0."""
    tokens_by_prefix = {
        AMENITY_PREFIX: F.col("amenities"),
        CONTRACT_PREFIX: F.array("contract_type"),
    }
    for prefix, tokens in tokens_by_prefix.items():
        names = [name for name in features if name.startswith(prefix)]
        indicator_cols = {
            name.removeprefix(prefix): f"_{column_name(name)}" for name in names
        }
        compact = with_indicators(compact, tokens, indicator_cols)

    def feature_expr(name: str) -> str:
        if name.startswith(tuple(tokens_by_prefix)):
            return f"`_{column_name(name)}`"
        return name if name in NUMERIC_FEATURES else "0"

    return compact.selectExpr(
        *keep_cols, *(f"{feature_expr(n)} AS `{column_name(n)}`" for n in features)
    )


def vectorize(
    compact: DataFrame,
    row_key: Sequence[str],
    keep_cols: Sequence[str],
    amenities: Vocabulary,
    contract_types: Vocabulary,
    numeric_features: Sequence[str] = NUMERIC_FEATURES,
    keys_are_unique: bool = False,
) -> FeatureVectors:
    """Assemble all features into a sparse vector, keeping the unique ``row_key`` and ``keep_cols``.

    Numeric features come first, then contract types by code point, then amenities by descending
    frequency. Raising the amenity frequency threshold therefore only truncates the vectors.
    """
    numeric_rows = [(0, rank, name) for rank, name in enumerate(numeric_features)]
    names = (
        create_small_df(
            compact.sparkSession, numeric_rows, "kind int, rank long, feature string"
        )
        .union(
            feature_names_with_sort_keys(contract_types, 1, F.lit(0), CONTRACT_PREFIX)
        )
        .union(feature_names_with_sort_keys(amenities, 2, -F.col("n"), AMENITY_PREFIX))
    )
    indexed = with_row_number(names, names.columns).withColumn(
        "position", F.col("ordinal") - 1
    )
    active_flags = F.array_append(
        F.transform("amenities", lambda token: F.concat(F.lit(AMENITY_PREFIX), token)),
        F.concat(F.lit(CONTRACT_PREFIX), "contract_type"),
    )
    dictionary = FeatureDictionary.of(indexed)
    return FeatureVectors.assemble(
        compact,
        row_key,
        keep_cols,
        numeric_features,
        active_flags,
        dictionary,
        keys_are_unique,
    )


def feature_names_with_sort_keys(
    vocabulary: Vocabulary, kind: int, rank: Column, prefix: str
) -> DataFrame:
    """Return a vocabulary's feature names, preceded by the ``kind`` and ``rank`` sort keys."""
    return vocabulary.counts.rows.select(
        F.lit(kind), rank, F.concat(F.lit(prefix), VALUE)
    )
