"""Build document keys and join per-document results back to the source rows.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are one document
and get the same result. Rows that share only the ID are distinguished by a checksum of their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.key_filter import BloomFilter
from rentloom.operators.lookup import Lookup
from rentloom.operators.sizing import measure_materialized

KEY_COLUMNS = ["doc_id", "checksum"]
_JOIN_KEY_COLUMNS = ["id_or_zero", "has_no_id", "checksum"]

# Document spans, either one per row or as an array per document. The end is exclusive.
SPAN_SCHEMA = "doc_id long, checksum int, start int, end int"
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the key columns and the text, replacing null text with an empty string."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized results with one row per key, replacing same-named non-key columns.

    The results are broadcast if their measured size is small enough. Otherwise the documents that
    have results are shuffled, and a Bloom filter lets the others bypass the join.
    """
    value_columns = [name for name in results.columns if name not in KEY_COLUMNS]
    measured = measure_materialized(
        results.select(*_join_key(*map(F.col, KEY_COLUMNS)), *value_columns)
    )
    lookup = Lookup(measured.rows, tuple(_JOIN_KEY_COLUMNS), measured.n_bytes)
    keyed_docs = _nest_rows_with_key(docs.drop(*value_columns))
    if lookup.fits_broadcast:
        return lookup.attach(keyed_docs).select("row.*", *value_columns)
    bloom_filter = BloomFilter.of(measured.rows, _JOIN_KEY_COLUMNS, measured.n_rows)
    joined = lookup.attach(bloom_filter.passing(keyed_docs)).unionByName(
        bloom_filter.stopped(keyed_docs), True
    )
    return joined.select("row.*", *value_columns)


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each of the distinct ``keys``."""
    join_keys = keys.select(*_join_key(*map(F.col, KEY_COLUMNS)))
    return (
        _nest_rows_with_key(docs)
        .dropDuplicates(_JOIN_KEY_COLUMNS)
        .join(join_keys, _JOIN_KEY_COLUMNS)
        .select("row.*")
    )


def _nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Add the join key and nest the caller's columns in a struct to avoid name collisions."""
    return docs.select(*_join_key(*_key_columns()), F.struct("*").alias("row"))


def _join_key(doc_id: Column, checksum: Column) -> list[Column]:
    """Encode the key as plain non-null columns, so that a join can reuse an earlier shuffle."""
    columns = (F.zeroifnull(doc_id), doc_id.isNull(), checksum)
    return [column.alias(name) for column, name in zip(columns, _JOIN_KEY_COLUMNS)]


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("checksum"),
    ]


def build_spans(
    docs: pa.RecordBatch | pa.Table,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch | pa.Table:
    """Build span records for the documents at ``row_indices``. Runs inside a task."""
    spans = (
        docs.select(KEY_COLUMNS)
        .take(row_indices)
        .append_column("start", pa.array(starts, pa.int32()))
    )
    return spans.append_column("end", pa.array(starts + lengths, pa.int32()))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Return one row per document that has spans, with its merged spans as a sorted array."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        merge_spans(spans).groupBy(*KEY_COLUMNS).agg(sorted_spans.alias(output_column))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
