"""Deduplicate long byte substrings by distributed prefix doubling, keeping the first occurrence.

Ranking shuffles many bytes per position, so irrelevant positions are pruned first. Exact duplicate
texts are ranked only once. A window with a unique winnowing fingerprint is itself unique
(Schleimer et al., 2003), so only the regions around shared fingerprints are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm import arrays, documents
from rentloom.llm.batches import Batches, slice_batches
from rentloom.llm.buckets import (
    BUCKET_BYTES,
    BucketExchange,
    RecordChunk,
    chunk_records,
)
from rentloom.llm.documents import KEY_COLUMNS, SPAN_LIST_TYPE, SPAN_SCHEMA
from rentloom.llm.expressions import bind_once
from rentloom.llm.prefix_doubling import (
    group_by_shard,
    offset_to_position,
    find_repeated_positions,
    shard_task_count,
)
from rentloom.llm.words import text_bytes
from rentloom.operators.key_filter import BloomFilter
from rentloom.operators.ordered import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from rentloom.sources.scratch import materialize

# Long texts are fingerprinted and ranked in overlapping pieces of this many windows.
_PIECE_WINDOWS = 1 << 15

_MAX_FINGERPRINTED_BYTES = 32
_FINGERPRINT_RECORD_BYTES = 28


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that has an earlier occurrence.

    Earlier means under a smaller ``doc_id`` or at a smaller offset in the same text, where the two
    may overlap. Substrings are taken from the input's UTF-8 bytes and never span documents. Every
    row is returned with these columns, which replace any of the same name:

    - ``removed_spans``: the maximal removed spans, as zero-based byte offsets;
    - ``kept_bytes``: the remaining bytes. A span boundary may split a multi-byte character.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id and text
    count as one document; different texts with the same id are ordered by checksum. Rows with a
    null id are unchanged and do not affect other rows. Empty input produces an empty result.
    """
    if not 2 <= min_length <= _PIECE_WINDOWS:
        raise ValueError(f"min_length must be between 2 and {_PIECE_WINDOWS}")
    n_bytes = F.octet_length(documents.text_or_empty())
    is_eligible = F.isnotnull("doc_id") & (n_bytes >= min_length)
    texts = documents.select_key_and_text(docs).filter(is_eligible)
    unique_texts, duplicate_spans, unique_bytes = _split_exact_duplicates(texts)
    pieces = _split_regions_into_pieces(
        texts,
        _find_candidate_regions(unique_texts, unique_bytes, min_length),
        min_length,
    )
    spans = _find_repeated_spans(pieces, min_length).unionByName(duplicate_spans)

    spans_by_doc = materialize(
        documents.collect_spans(spans, "removed_spans"), free_shuffles=True
    )
    spans_or_empty = F.coalesce("removed_spans", F.array().cast(SPAN_LIST_TYPE))
    with_spans = documents.attach(docs, spans_by_doc).withColumn(
        "removed_spans", spans_or_empty
    )
    starts = F.array_prepend(F.col("removed_spans").end, 0)
    kept_slices = _byte_slices(
        starts, F.array_append(F.col("removed_spans").start, n_bytes)
    )
    # concat_ws only takes strings, but concatenates them bytewise even if they are invalid UTF-8.
    concatenated = F.concat_ws("", kept_slices.cast("array<string>"))
    return with_spans.withColumn("kept_bytes", concatenated.cast("binary"))


def _split_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the unique texts, full-text spans for later duplicates, and the unique byte total.

    Texts are compared by digest, so text content is only shuffled for duplicate input rows.
    """
    content_key = [
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("end"),
    ]
    digests = materialize(texts.groupBy(*KEY_COLUMNS, *content_key).count())
    first_docs = digests.groupBy("digest", "checksum", "end").agg(
        F.min("doc_id").alias("doc_id")
    )
    flagged = digests.join(
        first_docs.select(*KEY_COLUMNS, F.lit(True).alias("is_first")),
        KEY_COLUMNS,
        "left",
    )
    duplicates = flagged.fillna(False, "is_first").filter(
        ~F.col("is_first") | (F.col("count") > 1)
    )
    duplicates = materialize(duplicates.select(*KEY_COLUMNS, "is_first", "end"))

    flagged_texts = documents.attach(texts, duplicates.drop("end"))
    unique_texts = flagged_texts.filter("is_first IS NULL")
    if not duplicates.filter("is_first").isEmpty():
        unique_texts = unique_texts.unionByName(
            flagged_texts.filter("is_first").dropDuplicates(KEY_COLUMNS)
        )
    duplicate_spans = duplicates.filter("NOT is_first").select(
        *KEY_COLUMNS, F.lit(0).alias("start"), "end"
    )
    return (
        unique_texts.drop("is_first"),
        duplicate_spans,
        first_docs.agg(F.sum("end")).first()[0] or 0,
    )


def _find_candidate_regions(
    texts: DataFrame, n_bytes: int, min_length: int
) -> DataFrame:
    """Return spans that cover every repeated window, with few false positives."""
    spark = texts.sparkSession
    bucket_bytes = BUCKET_BYTES.of(spark)
    gram_size = min((min_length + 1) // 2, _MAX_FINGERPRINTED_BYTES)

    def emit_fingerprints(batches: Batches) -> Iterator[RecordChunk]:
        return chunk_records(
            (_winnow(docs, min_length, gram_size) for docs in slice_batches(batches)),
            bucket_bytes,
        )

    def match_fingerprints(
        records: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        fingerprints = records["fingerprint"].to_numpy()
        is_shared = arrays.is_duplicated(fingerprints)
        is_first = ~is_shared
        shared_idx = np.flatnonzero(is_shared)
        is_first[
            shared_idx[np.unique(fingerprints[shared_idx], return_index=True)[1]]
        ] = True
        return records.drop_columns("fingerprint").filter(is_shared), records.filter(
            is_first
        )

    n_fingerprints = 2 * n_bytes // (min_length - gram_size + 2)
    record_bytes = n_fingerprints * _FINGERPRINT_RECORD_BYTES
    exchange = BucketExchange("fingerprint", match_fingerprints, SPAN_SCHEMA)
    return documents.merge_spans(
        exchange.run(texts, KEY_COLUMNS, emit_fingerprints, record_bytes)
    )


def _winnow(docs: pa.RecordBatch, min_length: int, gram_size: int) -> pa.RecordBatch:
    """Return one fingerprinted span per run of windows with the same minimum-hash position."""
    data, offsets = text_bytes(docs["text"])
    stops = offsets[1:] - min_length
    text_bounds = np.concatenate((offsets, stops))
    positions = np.arange(2 * _PIECE_WINDOWS, dtype=np.uint32)
    runs = []
    for piece_start in range(0, len(data) - min_length, _PIECE_WINDOWS):
        hashes = arrays.byte_hashes(
            data[piece_start : piece_start + _PIECE_WINDOWS + min_length - 1], gram_size
        )
        # Pack each hash's high bits above its position, so the minimum also gives the argmin.
        packed = (hashes.view("<u4")[1::2] & ~positions[-1]) | positions[: len(hashes)]
        minima = arrays.sliding_window_min(packed, min_length - gram_size + 1)
        is_boundary = np.append(arrays.key_change_mask(minima), True)
        is_boundary[np.clip(text_bounds - piece_start, 0, len(minima))] = True
        run_bounds = piece_start + np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, run_bounds[:-1], side="right") - 1
        in_text = run_bounds[:-1] < stops[rows]
        starts = run_bounds[:-1][in_text]
        ends = run_bounds[1:][in_text]
        rows = rows[in_text]
        runs.append(
            (rows, starts, ends, hashes[minima[starts - piece_start] & positions[-1]])
        )
    rows, starts, ends, fingerprints = map(np.concatenate, zip(*runs))
    spans = documents.build_spans(
        docs, rows, starts - offsets[rows], ends - starts + min_length - 1
    )
    return spans.append_column("fingerprint", pa.array(fingerprints))


def _split_regions_into_pieces(
    texts: DataFrame, regions: DataFrame, min_length: int
) -> DataFrame:
    """Materialize the regions' bytes as short pieces, with positions that preserve corpus order."""
    spark = texts.sparkSession
    starts = F.sequence("start", F.col("end") - min_length, F.lit(_PIECE_WINDOWS))
    pieces = regions.withColumn("start", F.explode(starts)).withColumn(
        "end", F.least("end", F.col("start") + _PIECE_WINDOWS + min_length - 1)
    )
    with_offsets = with_running_aggregates(
        materialize(pieces, free_shuffles=True),
        [],
        [*KEY_COLUMNS, "start"],
        min_slices=spark.sparkContext.defaultParallelism,
        offset=RunningAggregate.total(
            F.col("end") - F.col("start") + 1, PRECEDING_FRAME
        ),
    )
    position = offset_to_position(F.col("offset"), BUCKET_BYTES.of(spark)).alias(
        "position"
    )
    locations = F.collect_list(F.struct("start", "end", position))
    pieces_by_doc = materialize(
        with_offsets.groupBy(KEY_COLUMNS).agg(locations.alias("at"))
    )
    candidates = BloomFilter.of(
        pieces_by_doc, KEY_COLUMNS, pieces_by_doc.count()
    ).passing(texts)
    with_data = F.arrays_zip(
        "at", _byte_slices(F.col("at.start"), F.col("at.end")).alias("data")
    )
    exploded = (
        candidates.dropDuplicates(KEY_COLUMNS)
        .join(pieces_by_doc, KEY_COLUMNS)
        .select(*KEY_COLUMNS, F.inline(with_data))
    )
    return materialize(
        exploded.select(*KEY_COLUMNS, "at.start", "at.position", "data"),
        free_shuffles=True,
    )


def _find_repeated_spans(pieces: DataFrame, min_length: int) -> DataFrame:
    """Return the document spans covered by repeated windows in the pieces."""

    def map_to_spans(shard_repeats: pa.Table, shard_pieces: pa.Table) -> pa.Table:
        shard_pieces = shard_pieces.sort_by("position")
        position, length = arrays.columns(shard_repeats, "position", "length")
        piece_positions, piece_starts = arrays.columns(
            shard_pieces, "position", "start"
        )
        rows = np.searchsorted(piece_positions, position, side="right") - 1
        start = piece_starts[rows] + position - piece_positions[rows]
        return documents.build_spans(shard_pieces, rows, start, length + min_length - 1)

    n_tasks = shard_task_count(pieces)
    repeats = group_by_shard(
        find_repeated_positions(pieces, min_length, n_tasks), n_tasks
    )
    return repeats.cogroup(group_by_shard(pieces.drop("data"), n_tasks)).applyInArrow(
        map_to_spans, SPAN_SCHEMA
    )


def _byte_slices(starts: Column, ends: Column) -> Column:
    """Return an array with the text's bytes for each ``[start, end)`` range."""

    def slice_bytes(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    return bind_once(documents.text_or_empty().cast("binary"), slice_bytes)
