"""Compute a model's errors after each boosting iteration in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.models.columns import align_features
from rentloom.models.ensemble import Ensemble
from rentloom.models.trees import to_feature_matrix

# Computes per-row errors from arrays of labels and scores.
RowError = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Relative tolerance. Smaller differences can come from summation order and are not improvements.
_LOSS_TOLERANCE = 1e-13


def compute_staged_errors(
    model: Ensemble, df: DataFrame, label: Column, error_fns: Mapping[str, RowError]
) -> DataFrame:
    """Return a wide table's row count ``n`` and mean errors after each zero-indexed ``tree``.

    Each task evaluates every tree once and emits only partial sums. Empty input returns no rows.
    """
    trees = model.trees
    n_features = len(model.features)

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        sums = {name: np.zeros(len(trees)) for name in error_fns}
        for batch in batches:
            matrix = to_feature_matrix(batch["features"], n_features)
            labels = batch["label"].to_numpy()
            n_rows = n_rows + batch.num_rows
            scores = np.zeros(batch.num_rows)
            for iteration, tree in enumerate(trees):
                scores += tree.predict(matrix)
                for name, error_fn in error_fns.items():
                    sums[name][iteration] += error_fn(labels, scores).sum()
        if n_rows:
            yield pa.record_batch(
                {"tree": range(len(trees)), "n": [n_rows] * len(trees), **sums}
            )

    features = align_features(df, model.features).alias("features")
    input_df = df.select(features, label.cast("double").alias("label"))
    schema = ", ".join(
        ["tree long", "n long", *(f"{name} double" for name in error_fns)]
    )
    means = ((F.sum(name) / F.sum("n")).alias(name) for name in error_fns)
    return (
        input_df.mapInArrow(sum_partition_errors, schema)
        .groupBy("tree")
        .agg(F.sum("n").alias("n"), *means)
    )


def find_best_iteration(losses: Sequence[float], patience: int) -> int:
    """Return the earliest iteration with the lowest loss, subject to early stopping.

    Later losses are ignored once ``patience`` consecutive iterations fail to improve.
    """
    best_iter = 0
    for iteration, loss in enumerate(losses):
        if iteration <= best_iter + patience and loss < losses[best_iter] * (
            1 - _LOSS_TOLERANCE
        ):
            best_iter = iteration
    return best_iter
