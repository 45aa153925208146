"""Regression trees as NumPy arrays, evaluated on one Arrow batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Branch indices for a value below the threshold, at or above it, and null.
YES, NO, MISSING = 0, 1, 2
NO_FEATURE = -1

# Limits each dense matrix built from sparse vectors to 32 MiB.
MAX_CELLS_PER_BATCH = 1 << 22
# Maximum depth at which a row's decision path fits in one byte.
_SHALLOW_DEPTH = 8
# Number of trees that share split results. Bounds task memory regardless of model size.
_TREES_PER_BATCH = 256

# A binary split's feature index, threshold, and whether null takes the NO branch.
SplitCondition = tuple[int, float, bool]


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays with one entry per node, root first.

    ``feature`` indexes the model's features and ``children`` has a column per branch. A leaf has
    ``NO_FEATURE`` and is its own child, so traversal can run ``depth`` steps for every row.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    leaf_value: np.ndarray
    depth: int

    @property
    def is_shallow_binary(self) -> bool:
        """Whether depth is at most ``_SHALLOW_DEPTH`` and nulls always go to a YES or NO child."""
        yes, no, missing = self.children.T
        return self.depth <= _SHALLOW_DEPTH and bool(
            ((missing == yes) | (missing == no)).all()
        )

    def questions(self, nodes: Sequence[int]) -> list[SplitCondition]:
        null_is_no = self.children[nodes, MISSING] == self.children[nodes, NO]
        fields = self.feature[nodes], self.threshold[nodes], null_is_no
        return list(zip(*(field.tolist() for field in fields)))

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, given a feature matrix of shape (n_features, n_rows)."""
        n_rows = matrix.shape[1]
        rows = np.arange(n_rows)
        node = np.zeros(n_rows, dtype=np.intp)
        offsets = np.maximum(self.feature, 0) * n_rows
        for _ in range(self.depth):
            branches = select_branches(
                matrix.take(offsets.take(node) + rows), self.threshold.take(node)
            )
            node = self.children.take(3 * node + branches)
        return self.leaf_value.take(node)


def build_predictor(
    trees: Sequence[Tree],
) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    """Build a function that yields the result of :meth:`Tree.predict` for each tree in order.

    Trees often share split conditions. Each distinct condition is evaluated once per batch of
    trees into a bitmask over the rows, and the trees are then traversed with bitwise operations.
    """
    starts = range(0, len(trees), _TREES_PER_BATCH)
    predictors = [
        _build_batch_predictor(trees[i : i + _TREES_PER_BATCH]) for i in starts
    ]
    return lambda matrix: (
        output for predict in predictors for output in predict(matrix)
    )


def _build_batch_predictor(
    trees: Sequence[Tree],
) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
    condition_index: dict[SplitCondition, int] = {}

    def pad_tree(tree: Tree) -> tuple[list[np.ndarray], np.ndarray]:
        """Pad every path to full depth and return the per-level condition ids and leaf values."""
        condition_ids = np.zeros(len(tree.feature), np.int32)
        splits = np.flatnonzero(tree.feature >= 0)
        condition_ids[splits] = [
            condition_index.setdefault(cond, len(condition_index))
            for cond in tree.questions(splits)
        ]
        levels, nodes = [], np.zeros(1, int)
        for _ in range(tree.depth):
            levels.append(condition_ids[nodes])
            nodes = np.concatenate(
                [tree.children[nodes, YES], tree.children[nodes, NO]]
            )
        return levels, tree.leaf_value[nodes]

    prepared_trees = [
        pad_tree(tree) if tree.is_shallow_binary else tree for tree in trees
    ]

    def predict(matrix: np.ndarray) -> Iterator[np.ndarray]:
        split_masks = np.array(
            [np.packbits(takes_no_branch(matrix, *cond)) for cond in condition_index]
        )
        for prepared_tree in prepared_trees:
            if isinstance(prepared_tree, tuple):
                levels, leaf_values = prepared_tree
                yield leaf_values.take(
                    _encode_decision_paths(split_masks, levels, matrix.shape[1])
                )
            else:
                yield prepared_tree.predict(matrix)

    return predict


def _encode_decision_paths(
    split_masks: np.ndarray, levels: Sequence[np.ndarray], n_rows: int
) -> np.ndarray:
    """Encode each row's path as a byte, setting a bit for each level that takes the NO branch."""
    paths = np.zeros(n_rows, np.uint8)
    node_masks = np.uint8(0xFF)
    for condition_ids in levels:
        no_branch_masks = split_masks.take(condition_ids, axis=0) & node_masks
        paths += np.unpackbits(
            np.bitwise_or.reduce(no_branch_masks), count=n_rows
        ) * np.uint8(len(condition_ids))
        if condition_ids is not levels[-1]:
            node_masks = np.concatenate([node_masks ^ no_branch_masks, no_branch_masks])
    return paths


def takes_no_branch(
    matrix: np.ndarray, feature: int, threshold: float, null_is_no: bool
) -> np.ndarray:
    return (
        ~(matrix[feature] < threshold) if null_is_no else matrix[feature] >= threshold
    )


def select_branches(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return (values >= thresholds) * np.uint8(NO) + np.isnan(values) * np.uint8(MISSING)


def to_feature_matrix(rows: pa.Array, n_features: int) -> np.ndarray:
    """Convert a batch of feature arrays to an (n_features, n_rows) matrix, with NaN for null."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), n_features).T)


def iter_dense_slices(
    indices: pa.ListArray, values: pa.ListArray, feature_indices: Sequence[int]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Densify the selected features of a batch of sparse vectors, one slice of rows at a time.

    Yield each row slice with its matrix of shape (n_features, n_rows).
    """
    step = max(MAX_CELLS_PER_BATCH // max(len(feature_indices), 1), 1)
    selected = pa.array(feature_indices, pa.int32())
    for rows in (slice(start, start + step) for start in range(0, len(indices), step)):
        features = (
            pc.index_in(indices[rows].flatten(), selected)
            .fill_null(NO_FEATURE)
            .to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(indices[rows])), indices[rows].value_lengths()
        )
        # Values of unselected features go to a trailing dummy feature, which is then dropped.
        matrix = np.zeros((len(feature_indices) + 1, len(indices[rows])))
        matrix[features, row_indices] = values[rows].flatten().to_numpy()
        yield rows, matrix[:-1]
