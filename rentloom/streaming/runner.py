"""Helpers for reading a table as a file stream and running a query over all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rentloom.limits import STREAM_BATCH_BYTES
from rentloom.sources.tables import SCHEMAS, Tables, conform_to_schema


def read_stream(tables: Tables, name: str) -> DataFrame:
    """Stream a table's Parquet files, or return the streaming DataFrame that overrides it."""
    if name in tables.given:
        if not tables[name].isStreaming:
            raise ValueError(
                f"only a streaming DataFrame can stand in for {name} in this job"
            )
        return tables[name]
    reader = tables.spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES.of(tables.spark))
    # By default, Spark ignores files more than a week older than the latest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob. This glob matches a directory or a file.
    return conform_to_schema(
        reader.parquet(f"{tables.data_dir}/{name}.{{parquet}}"), name
    )


def process_available_batches(
    stream_df: DataFrame, folder: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` on each micro-batch of new or updated rows until no input remains.

    After a restart, the uncommitted batch is replayed with the same batch ID and rows, so
    ``write_batch`` must be idempotent.
    """
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
