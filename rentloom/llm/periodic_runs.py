"""Detect consecutively repeated word sequences in a text and collapse each to one occurrence."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.batches import text_udf
from rentloom.llm.maximal_pairs import Run, find_runs
from rentloom.llm.words import Words, remove_word_spans

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, kept_text string"
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find and collapse every run of at least ``min_words`` words and ``min_repeats`` periods.

    A run is a maximal span in which words one period apart are equal. Its period is the smallest
    for which this holds. Words are split on ASCII whitespace. Every row is returned with these
    columns, which overwrite any with the same name:

    - ``runs``: the zero-based ``start``, ``length`` and ``period`` of each run, in words, sorted by
      start and period. Runs may overlap or be nested;
    - ``kept_text``: the text with each run's words after its first period removed, and all other
      whitespace preserved.

    Null and empty texts have no runs and are unchanged. Texts are processed in full, with no limit
    on the period. Rows are processed independently without a shuffle, so ids, duplicate rows and
    duplicate texts have no effect. Empty input returns an empty result.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("min_words must be at least 1, and min_repeats at least 2")
    kernel = partial(_collapse_runs, min_words=min_words, min_repeats=min_repeats)
    result = text_udf(kernel, _RESULT_SCHEMA)("text")
    # Texts without runs are not serialized back from Python, so fall back to the original.
    return docs.withColumns(
        {"runs": result.runs, "kept_text": F.coalesce(result.kept_text, "text")}
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words = Words.of(texts)
    word_ids, vocab = words.numbered()
    row_ids = np.repeat(np.arange(len(texts)), words.counts + 1)
    sequence = row_ids * (len(vocab) + 1) + np.insert(
        word_ids, words.bounds[1:], len(vocab)
    )
    raw_runs = np.array(find_runs(sequence, min_words, min_repeats), dtype=np.int64)
    positions, lengths, periods = raw_runs.reshape(-1, len(Run._fields)).T

    rows = row_ids[positions]
    starts = positions - rows
    runs = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], lengths, periods], Run._fields
    )
    runs_by_row = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), runs
    )
    collapsed_texts = remove_word_spans(
        texts, words, starts + periods, starts + lengths
    )
    return pa.StructArray.from_arrays(
        [runs_by_row, collapsed_texts], ["runs", "kept_text"]
    )
