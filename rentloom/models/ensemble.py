"""Validation, storage and scoring for additive regression tree ensembles with named features."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from rentloom.limits import MAX_MODEL_NODES
from rentloom.models.columns import align_features
from rentloom.models.trees import NO_FEATURE, Tree, to_feature_matrix, build_predictor
from rentloom.schema import TREES_SCHEMA
from rentloom.sources import files

# One entry of a tree's ``nodes``, with the fields of ``schema.TREE_NODE_SCHEMA``.
Node = Mapping[str, Any]

_CHILD_FIELDS = ("yes_node", "no_node", "missing_node")
_FEATURES_FILE = "feature_names.json"


class MalformedModelError(ValueError):
    """Raised when a model is invalid or incomplete and cannot be evaluated."""


@dataclass(frozen=True)
class Ensemble:
    """A model whose score is the sum of one leaf value from each tree."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(
        cls, trees: Iterable[Sequence[Node]], features: Sequence[str] | None = None
    ) -> Ensemble:
        """Validate and compile trees. ``features`` defaults to the sorted split features."""
        trees = list(trees)
        if not trees:
            raise MalformedModelError("the model has no trees")
        if not all(nodes and all(nodes) for nodes in trees):
            raise MalformedModelError("a tree is empty or has a null node")
        if features is None:
            features = sorted(
                {node.get("feature") for nodes in trees for node in nodes} - {None}
            )
        feature_index = {name: i for i, name in enumerate(features)}
        return cls(
            tuple(features),
            tuple(compile_tree(nodes, feature_index) for nodes in trees),
        )

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, features: Sequence[str] | None = None
    ) -> Ensemble:
        """Collect a model from a table with one tree per row, after checking the node limit."""
        n_nodes = trees_df.agg(F.sum(F.size("nodes"))).first()[0] or 0
        if n_nodes > MAX_MODEL_NODES.of(trees_df.sparkSession):
            raise ValueError(
                f"a model of {n_nodes} nodes exceeds {MAX_MODEL_NODES.setting}"
            )
        arrow_table = trees_df.select("tree_id", "nodes").toArrow().sort_by("tree_id")
        return cls.from_nodes(arrow_table["nodes"].to_pylist(), features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        features = files.read_json(spark, f"{path}/{_FEATURES_FILE}")
        if features is None:
            raise MalformedModelError(f"the model in {path} was only half saved")
        return cls.from_table(
            spark.read.schema(TREES_SCHEMA).parquet(f"{path}/trees"), features
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``trees`` table and the feature names under ``path``."""
        # Invalidate the old feature names first, so an interrupted save never pairs them with the
        # new trees.
        files.write_json(spark, f"{path}/{_FEATURES_FILE}", None)
        self.to_table(spark).coalesce(1).write.parquet(
            f"{path}/trees", mode="overwrite"
        )
        files.write_json(spark, f"{path}/{_FEATURES_FILE}", self.features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"tree_id": i, "nodes": nodes} for i, nodes in enumerate(self.to_nodes())
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(TREES_SCHEMA)), TREES_SCHEMA
        )

    def to_nodes(self) -> list[list[Node]]:
        return [self._nodes(tree) for tree in self.trees]

    def with_features(self, features: Sequence[str]) -> Ensemble:
        """Return the model reindexed to ``features``, which must include every split feature."""
        return Ensemble.from_nodes(self.to_nodes(), features)

    def score(self, df: DataFrame) -> Column:
        """Return the raw score for each row of a wide feature table, matching columns by name."""
        predict = build_predictor(self.trees)
        n_features = len(self.features)

        @F.arrow_udf(DoubleType())
        def raw_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                sum(predict(to_feature_matrix(rows, n_features)), np.zeros(len(rows)))
            )

        return raw_score(align_features(df, self.features))

    def _nodes(self, tree: Tree) -> list[Node]:
        def nan_to_none(value: float) -> float | None:
            return None if math.isnan(value) else value

        nodes = []
        for i, feature in enumerate(tree.feature):
            node = {"node": i, "cover": nan_to_none(tree.cover[i])}
            if feature == NO_FEATURE:
                node["leaf_value"] = tree.leaf_value[i]
            else:
                node |= {
                    "feature": self.features[feature],
                    "threshold": tree.threshold[i],
                }
                node |= zip(_CHILD_FIELDS, tree.children[i].tolist())
                node["gain"] = nan_to_none(tree.gain[i])
            nodes.append(node)
        return nodes


def compile_tree(nodes: Sequence[Node], feature_index: Mapping[Any, int]) -> Tree:
    """Convert a tree's nodes to arrays, raising :class:`MalformedModelError` if it is invalid."""
    nodes = sorted(nodes, key=lambda node: node["node"] != 0)
    node_index = {
        node["node"]: i for i, node in enumerate(nodes) if node["node"] is not None
    }
    if 0 not in node_index or len(node_index) < len(nodes):
        raise MalformedModelError(
            "a tree lacks node 0, or its node numbers are not distinct"
        )

    children = {}
    for i, node in enumerate(nodes):
        is_split = node.get("feature") is not None
        required_field = "threshold" if is_split else "leaf_value"
        if node.get(required_field) is None or math.isnan(node[required_field]):
            raise MalformedModelError(
                f"node {node['node']} of a tree has no {required_field}"
            )
        if is_split and any(
            node.get(field) not in node_index for field in _CHILD_FIELDS
        ):
            raise MalformedModelError(
                f"node {node['node']} of a tree leads to a missing node"
            )
        children[i] = (
            [node_index[node[field]] for field in _CHILD_FIELDS] if is_split else []
        )

    height = {}
    try:
        for i in TopologicalSorter(children).static_order():
            height[i] = max((height[child] + 1 for child in children[i]), default=0)
    except CycleError as error:
        raise MalformedModelError("a tree has a cycle") from error

    def to_float_array(field: str) -> np.ndarray:
        return np.array([node.get(field) for node in nodes], dtype=float)

    names = [node.get("feature") for node in nodes]
    return Tree(
        feature=np.array(
            [NO_FEATURE if name is None else feature_index[name] for name in names]
        ),
        threshold=to_float_array("threshold"),
        children=np.array([children[i] or [i, i, i] for i in range(len(nodes))]),
        gain=to_float_array("gain"),
        cover=to_float_array("cover"),
        leaf_value=to_float_array("leaf_value"),
        depth=height[0],
    )


def gain_importance(trees_df: DataFrame) -> DataFrame:
    """Compute each feature's split count (``n_splits``) and mean gain (``importance``)."""
    splits_df = trees_df.select(F.inline("nodes")).where(F.isnotnull("feature"))
    return splits_df.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.avg("gain").alias("importance")
    )
