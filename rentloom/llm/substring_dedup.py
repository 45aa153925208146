"""Deduplicate passages across documents using super-k-mer partitioning.

Consecutive word windows that share a minimiser are shuffled to that minimiser's bucket as one
packed string. Within a bucket, windows are sorted by their words and counted. Hashes are used only
for partitioning, so duplicate detection is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm import arrays
from rentloom.llm.batches import Batches, slice_batches, text_udf
from rentloom.llm.buckets import BUCKET_BYTES, BucketExchange, chunk_records
from rentloom.llm.codebook import Codebook, phrases_to_word_ids
from rentloom.llm.documents import (
    KEY_COLUMNS,
    SPAN_LIST_TYPE,
    SPAN_SCHEMA,
    attach,
    select_key_and_text,
    collect_spans,
    build_spans,
)
from rentloom.llm.minimisers import NO_HOT_MINIMISERS, super_kmers, profile_minimisers
from rentloom.llm.words import Words, remove_word_spans
from rentloom.sources.scratch import materialize


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Every row is returned with these columns, which replace any of the same name:

    - ``n_words``: the word count of the text;
    - ``removed_spans``: the maximal removed spans, as zero-based word offsets;
    - ``kept_text``: the text without those spans, with other whitespace preserved.

    Null and empty texts have no words and are unchanged. Texts are never truncated. Duplicates
    within one document, or among rows with the same id, are kept. Rows with a null id are
    unchanged and do not affect other rows. Empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    spans = _find_repeated_spans(
        select_key_and_text(docs).filter(F.isnotnull("doc_id")), window
    )
    spans_by_doc = materialize(
        collect_spans(spans, "removed_spans"), free_shuffles=True
    )
    spans_or_empty = F.coalesce("removed_spans", F.array().cast(SPAN_LIST_TYPE))
    with_spans = attach(docs, spans_by_doc).withColumn("removed_spans", spans_or_empty)
    affected_text = F.when(F.size("removed_spans") > 0, F.col("text"))
    deduped = text_udf(_remove_spans, "string")(affected_text, "removed_spans")
    n_words = text_udf(lambda texts: pa.array(Words.of(texts).counts), "long")("text")
    return with_spans.withColumns(
        {"n_words": n_words, "kept_text": F.coalesce(deduped, "text")}
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    def find_super_kmers(words: Words, hot_keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each super-k-mer's minimiser, row index, first word index and word count."""
        starts, rows = words.windows(window)
        hash_fn = partial(arrays.window_hashes, words.hashes())
        minimisers, idx, n_windows = super_kmers(
            hash_fn, starts, window, max(window // 3, 1), hot_keys
        )
        return minimisers, rows[idx], starts[idx], n_windows + window - 1

    def measure_sizes(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for docs in slice_batches(batches):
            words = Words.of(docs["text"])
            minimisers, _, starts, lengths = find_super_kmers(words, NO_HOT_MINIMISERS)
            yield minimisers, words.ends[starts + lengths - 1] - words.starts[starts]

    def build_records(batches: Batches) -> Batches:
        for docs in slice_batches(batches):
            words = Words.of(docs["text"])
            minimisers, rows, starts, lengths = find_super_kmers(words, hot_keys)
            spans = build_spans(
                docs, rows, starts - words.bounds[rows], lengths
            ).drop_columns("end")
            spans = spans.append_column("minimiser", pa.array(minimisers))
            for phrases in codebook.pack(words, starts, lengths):
                yield spans[: len(phrases)].append_column("words", phrases)
                spans = spans[len(phrases) :]

    codebook = Codebook.fit(texts)
    # Size buckets by raw text bytes, so compression never increases the words per bucket.
    n_bytes, hot_keys = profile_minimisers(texts.select("text"), measure_sizes)
    bucket_bytes = BUCKET_BYTES.of(texts.sparkSession)
    exchange = BucketExchange(
        "minimiser", partial(_count_windows, window=window), SPAN_SCHEMA
    )
    return exchange.run(
        texts,
        KEY_COLUMNS,
        lambda batches: chunk_records(build_records(batches), bucket_bytes),
        n_bytes,
    )


def _count_windows(
    records: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return spans also found under a smaller id, and super-k-mers with unresolved windows."""
    is_unresolved = ~arrays.is_duplicated(records["minimiser"].to_numpy())
    candidates = _deduplicate_by_position(records, np.flatnonzero(~is_unresolved))
    word_ids, lengths = phrases_to_word_ids(records["words"].take(candidates))
    offsets = arrays.lengths_to_offsets(lengths)[:-1]
    starts = arrays.concat_ranges(offsets, lengths - window + 1)
    rows = np.repeat(np.arange(len(candidates)), lengths - window + 1)
    order, counts = arrays.sort_windows(word_ids, starts, window)
    doc_ids = records["doc_id"].to_numpy()[candidates[rows[order]]]
    min_doc_ids = np.minimum.reduceat(doc_ids, arrays.lengths_to_offsets(counts)[:-1])
    dup_idx = np.sort(order[doc_ids > np.repeat(min_doc_ids, counts)])

    run_starts, n_windows = arrays.runs(starts[dup_idx] - np.arange(len(dup_idx)))
    starts = starts[dup_idx[run_starts]]
    rows = rows[dup_idx[run_starts]]
    n_words = n_windows + window - 1
    span_starts = records["start"].to_numpy()[candidates[rows]] + starts - offsets[rows]
    is_unresolved[np.delete(candidates, rows[n_words == lengths[rows]])] = True
    return build_spans(records, candidates[rows], span_starts, n_words), records.filter(
        is_unresolved
    )


def _deduplicate_by_position(records: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
    """Keep one row index per document and start, dropping copies from duplicate input rows."""
    keys = [column[rows] for column in arrays.columns(records, "start", *KEY_COLUMNS)]
    order = np.lexsort(keys)
    return rows[order[arrays.key_change_mask(*(column[order] for column in keys))]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    offsets = np.repeat(words.bounds[:-1], spans.value_lengths())
    starts, ends = (
        offsets + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    return remove_word_spans(texts, words, starts, ends)
