"""Array and map literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed constant array of any length, including zero, from a single JSON literal."""
    json_literal = F.lit(json.dumps(list(values)))
    return F.from_json(json_literal, f"array<{element_type}>", {"mode": "FAILFAST"})


def ordinal_encode(
    text: Column | str, codes: Mapping[str, float | str], code_type: str = "int"
) -> Column:
    """Map text to its code by exact match. Returns null for null or unmapped values."""
    keys = array_literal(codes, "string")
    values = array_literal(codes.values(), code_type)
    return F.try_element_at(F.map_from_arrays(keys, values), text)
