"""Save, load and rewrite fitted operators.

A fitted operator is a dataclass made of scalars, mappings, lookups and other fitted operators. It
is saved as one Parquet table per lookup, plus a JSON manifest that is written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import fields, is_dataclass, replace
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from rentloom.operators.encoding import TargetEncoder, Vocabulary
from rentloom.operators.imputation import Imputer
from rentloom.operators.lookup import Lookup
from rentloom.operators.stored_lookup import read_lookup, write_lookup
from rentloom.parallel import map_concurrently
from rentloom.sources import files

MANIFEST = "manifest.json"

Fitted = TypeVar("Fitted")


def find_lookups(fitted: Any) -> list[Lookup]:
    """All the lookups inside a fitted operator."""
    if isinstance(fitted, Lookup):
        return [fitted]
    if isinstance(fitted, Mapping) or is_dataclass(fitted):
        return [
            lookup
            for part in _get_components(fitted).values()
            for lookup in find_lookups(part)
        ]
    return []


def map_lookups(fitted: Fitted, change: Callable[[Lookup], Lookup]) -> Fitted:
    """A copy of a fitted operator with ``change`` applied to each of its lookups."""
    if isinstance(fitted, Lookup):
        return change(fitted)
    if isinstance(fitted, Mapping):
        return {name: map_lookups(part, change) for name, part in fitted.items()}
    if is_dataclass(fitted):
        return replace(fitted, **map_lookups(_get_components(fitted), change))
    return fitted


def save_fitted(spark: SparkSession, fitted: Any, path: str) -> None:
    """Save a fitted operator below ``path``. One saved there before holds until this is done."""
    lookups = []
    folder = f"lookups-{uuid.uuid4().hex}"

    def describe(part: Any, names: Iterable[str]) -> Any:
        if isinstance(part, Lookup):
            lookups.append((part, {"type": "Lookup", "table": "/".join(names)}))
            return lookups[-1][1]
        if isinstance(part, Mapping) or is_dataclass(part):
            parts = {
                name: describe(child, [*names, name])
                for name, child in _get_components(part).items()
            }
            return {"type": type(part).__name__, "parts": parts}
        return part

    def write(described: tuple[Lookup, dict]) -> None:
        lookup, entry = described
        entry |= write_lookup(lookup, f"{path}/{entry['table']}")

    manifest = describe(fitted, [folder])
    map_concurrently(spark, write, lookups)
    files.write_json(spark, f"{path}/{MANIFEST}", manifest)


def is_saved(spark: SparkSession, path: str) -> bool:
    return files.try_read_json(spark, f"{path}/{MANIFEST}") is not None


def load_fitted(spark: SparkSession, path: str, kind: type[Fitted]) -> Fitted:
    """Load the operator of type ``kind`` that :func:`save_fitted` wrote. This reads no rows."""
    types = {
        known.__name__: known
        for known in (kind, Imputer, TargetEncoder, Vocabulary, dict)
    }

    def build(entry: Any) -> Any:
        if not isinstance(entry, dict):
            return entry
        if entry["type"] == "Lookup":
            layout = {
                name: value
                for name, value in entry.items()
                if name not in ("type", "table")
            }
            return read_lookup(spark, f"{path}/{entry['table']}", **layout)
        return types[entry["type"]](
            **{name: build(part) for name, part in entry["parts"].items()}
        )

    return build(files.read_json(spark, f"{path}/{MANIFEST}"))


def _get_components(container: Any) -> Mapping[str, Any]:
    if isinstance(container, Mapping):
        return container
    return {field.name: getattr(container, field.name) for field in fields(container)}
