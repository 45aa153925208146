"""Pass rows to Python in Arrow batches limited by byte size, to bound memory use on long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rentloom.llm.arrays import lengths_to_offsets, runs

Batches = Iterator[pa.RecordBatch]

# Each task holds several off-heap copies of a batch, so Spark's 64 MiB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Approximate slice size, which bounds a task's intermediate arrays. Texts are never split.
_SLICE_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_udf(
    kernel: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to slices of the text and any extra columns."""

    def apply_in_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        slices = list(_iter_text_slices(texts)) or [slice(0, 0)]
        return pa.concat_arrays(
            [kernel(texts[s], *(col[s] for col in extra_cols)) for s in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)


def slice_batches(batches: Batches) -> Batches:
    """Split each batch into smaller batches based on the byte size of its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_text_slices(batch["text"])
    )


def _iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, num_rows in zip(
        *runs(lengths_to_offsets(byte_lengths)[:-1] // _SLICE_BYTES)
    ):
        yield slice(int(start), int(start + num_rows))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the user has already configured it.

    The setting is not restored afterwards because Spark reads it at query execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
