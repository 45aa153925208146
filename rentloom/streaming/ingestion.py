"""Ingest CSV deliveries as their lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.sizing import ensure_parallelism
from rentloom.plans.deliveries import (
    accepted_rows,
    is_skipped,
    parse_deliveries,
    rejected_lines,
)
from rentloom.sources import files
from rentloom.sources.csv_records import BAD_NUMBER, BAD_SHAPE, OK
from rentloom.sources.scratch import cached, resolve_output_folder
from rentloom.sources.tables import Source, open_tables, create_small_df, write_table
from rentloom.streaming.runner import process_available_batches, read_stream

_SKIPPED = "skipped"
_LINE_COUNTS_SCHEMA = "file_name string, outcome string, count bigint"


def stream_ingest_deliveries(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Route incoming lines to ``accepted`` or ``quarantine``, and return line counts per file.

    Each micro-batch writes its own partition in each table. A batch replayed after a restart
    overwrites that partition, so each line is stored and counted exactly once.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_deliveries")
    outcome = F.when(is_skipped(), _SKIPPED).otherwise(F.col("status")).alias("outcome")

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_deliveries(ensure_parallelism(lines, "line_id"))) as parsed:
            counts = parsed.groupBy("file_name", outcome).count()
            write_table(accepted_rows(parsed), f"{folder}/accepted/batch={batch_id}")
            write_table(rejected_lines(parsed), f"{folder}/quarantine/batch={batch_id}")
            write_table(counts, f"{folder}/line_counts/batch={batch_id}")

    process_available_batches(
        read_stream(open_tables(spark, data), "delivery_lines"), folder, write_batch
    )
    return _count_lines_per_file(spark, f"{folder}/line_counts")


def _count_lines_per_file(spark: SparkSession, path: str) -> DataFrame:
    if files.exists(spark, path):
        counts = spark.read.schema(_LINE_COUNTS_SCHEMA).parquet(path)
    else:
        counts = create_small_df(spark, [], _LINE_COUNTS_SCHEMA)
    outcome_aggs = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in (_SKIPPED, OK, BAD_SHAPE, BAD_NUMBER)
    ]
    return counts.groupBy("file_name").agg(
        F.sum("count").alias("n_lines"), *outcome_aggs
    )
