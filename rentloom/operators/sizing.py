"""Measure DataFrame sizes before choosing an execution strategy."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rentloom.sources.scratch import checkpoint

_BYTES_PER_FIELD = 16
_LISTENER_TIMEOUT_SECONDS = 2


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame whose size is measured rather than estimated by the optimizer."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def checkpoint_and_measure(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame, counting its rows and bytes in the same pass.

    The metrics arrive through a listener event, which a busy session may drop. In that case, the
    checkpoint is measured in a second pass.
    """
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *_size_aggregates(df)))
    return (
        _build_sized_table(checkpointed_df, observation.get)
        if _is_observation_complete(observation)
        else measure_materialized(checkpointed_df)
    )


def measure_materialized(df: DataFrame) -> SizedTable:
    """Count the rows and bytes of an already materialized DataFrame."""
    return _build_sized_table(df, df.agg(*_size_aggregates(df)).first().asDict())


def _size_aggregates(df: DataFrame) -> list[Column]:
    lengths = [
        length
        for field in df.schema
        if (length := _variable_length_bytes(field)) is not None
    ]
    byte_totals = (
        F.sum(length).alias(f"bytes_{i}") for i, length in enumerate(lengths)
    )
    return [F.count("*").alias("n_rows"), *byte_totals]


def _build_sized_table(df: DataFrame, metrics: dict[str, int | None]) -> SizedTable:
    n_rows = metrics.pop("n_rows")
    variable_bytes = sum(size or 0 for size in metrics.values())
    return SizedTable(
        df, n_rows, n_rows * len(df.columns) * _BYTES_PER_FIELD + variable_bytes
    )


def _variable_length_bytes(field: StructField) -> Column | None:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(data_type, AtomicType):
        return None
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        inner_types = (
            [subfield.dataType for subfield in element_type]
            if isinstance(element_type, StructType)
            else [element_type]
        )
        if all(isinstance(inner_type, NumericType) for inner_type in inner_types):
            return (
                F.array_size(field.name).cast("long")
                * len(inner_types)
                * _BYTES_PER_FIELD
            )
    raise TypeError(f"cannot measure nested columns: {field.name}")


def _is_observation_complete(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + _LISTENER_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than the cluster has cores.

    Use before expensive text parsing. A large table already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
