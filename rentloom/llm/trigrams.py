"""A byte trigram model that scores the likelihood of a text under each language."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm import arrays
from rentloom.llm.batches import Batches, map_batches, slice_batches, text_udf
from rentloom.llm.words import text_bytes

# Trigrams are hashed into a fixed number of bins per language to bound the model size.
_BIN_BITS = 16
_N_BINS = 1 << _BIN_BITS

# Trigrams centred on a non-letter map to this bin, which has zero weight.
_IGNORED = 0

# Lowercases ASCII letters and maps all other ASCII characters to a space.
_NORMALIZATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()

# Smoothing with a uniform distribution gives unseen trigrams the same penalty in every language.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of the trigram bins, with one row per language in sorted order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> TrigramModel:
        """Fit the model on the trigram counts of every ``text`` with a non-null ``lang``.

        Raises ``ValueError`` for more than ``max_languages`` labels, since every task holds the
        whole model in memory.
        """
        labelled = docs.select("lang", "text").filter(F.isnotnull("lang"))
        labels = (
            labelled.select("lang").distinct().orderBy("lang").limit(max_languages + 1)
        )
        languages = tuple(row["lang"] for row in labels.collect())
        if len(languages) > max_languages:
            raise ValueError(f"the column lang has more than {max_languages} values")
        row_offsets = {
            language: row * _N_BINS for row, language in enumerate(languages)
        }

        def count_trigrams(batches: Batches) -> Batches:
            histograms = defaultdict(int)
            for batch in slice_batches(batches):
                for language in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    histograms[language.as_py()] += np.bincount(
                        _trigram_bins(texts)[0], minlength=_N_BINS
                    )
            for language, counts in histograms.items():
                bins = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": row_offsets[language] + bins, "n": counts[bins]}
                )

        by_cell = map_batches(labelled, count_trigrams, "cell long, n long").groupBy(
            "cell"
        )
        cell, n = arrays.columns(
            by_cell.agg(F.sum("n").alias("n")).toArrow(), "cell", "n"
        )
        counts = np.zeros((len(languages), _N_BINS))
        counts.flat[cell], counts[:, _IGNORED] = n, 0

        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / _N_BINS
        log_probabilities = np.log(smoothed).astype(np.float32)
        log_probabilities[:, _IGNORED] = 0
        return cls(languages, log_probabilities)

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array of per-language log likelihoods, all zero for a text without letters."""

        def score(texts: pa.Array) -> pa.Array:
            bins, offsets = _trigram_bins(texts)
            sums = [
                np.add.reduceat(row.take(bins), offsets[:-1])
                for row in self.log_probabilities
            ]
            # Each byte appears in three trigrams but should only count as evidence once.
            values = np.array(sums, dtype=np.float64).T.ravel() / 3
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(sums), values
            )

        return text_udf(score, "array<double>")(text)


def _trigram_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bin of the trigram centred on each byte, and the text offsets."""
    data, offsets = text_bytes(texts)
    padded = np.frombuffer(
        b" " + data.tobytes().translate(_NORMALIZATION_TABLE) + b"  ", np.uint8
    )
    trigrams = np.ndarray(len(data), "<u4", padded, strides=1) << np.uint32(8)
    bins = trigrams * np.uint32(arrays.HASH_BASE >> 32) >> np.uint32(32 - _BIN_BITS)
    return np.where(padded[1:-2] == ord(" "), _IGNORED, bins).astype(np.intp), offsets
