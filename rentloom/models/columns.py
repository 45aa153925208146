"""Map between a model's feature names and the columns of a feature table."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "y"
KEYS = ("listing_id", "message_id")

# Non-feature columns that may appear in a feature table.
_RESERVED_COLUMNS = (*KEYS, "zone", LABEL)


def column_name(feature: str) -> str:
    """Encode a feature name as a unique column name that needs no quoting.

    Feature names contain advertiser text, but Spark column names are case-insensitive and a dot
    denotes a nested field. Unsafe characters are percent-encoded, so ``contract_Rent`` becomes
    ``contract_%52ent``.
    """

    def escape(character: str) -> str:
        is_safe = character.isprintable() and character.upper().lower() == character
        if is_safe and character not in '%.`"$' and feature not in _RESERVED_COLUMNS:
            return character
        return "".join(f"%{byte:02x}" for byte in character.encode())

    return "".join(map(escape, feature))


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature names of a wide table, in column order."""
    return [unquote(column) for column in df.columns if column not in _RESERVED_COLUMNS]


def align_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the given features into an array of doubles, using 0 for missing columns."""
    available = set(feature_names(df))
    expressions = [
        f"`{column_name(name)}`" if name in available else "0" for name in features
    ]
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")
