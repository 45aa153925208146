"""Compute connected components without collecting the graph to the driver."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.limits import Limit
from rentloom.llm.arrays import key_change_mask
from rentloom.llm.batches import Batches, map_batches
from rentloom.llm.buckets import BUCKET_BYTES, chunk_records
from rentloom.sources.scratch import materialize

# Target number of edges that a task contracts locally before each iteration.
EDGES_PER_TASK = Limit("spark.rentloom.llm.linksPerTask", 400_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of integers or structs of integers. In each iteration, tasks first
    contract their local edges into stars. Each node then takes its smallest neighbour as its
    parent. The edge to the parent is shortcut to the grandparent, and every other edge is relinked
    to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows, path lengths
    halve, and iteration stops when every component is a star.
    """
    spark = edges.sparkSession
    chunk_bytes = BUCKET_BYTES.of(spark)

    def contract_edges(batches: Batches) -> Batches:
        return (
            _to_star_edges(chunk) for _, chunk in chunk_records(batches, chunk_bytes)
        )

    edges = materialize(_orient_edges(edges, *map(F.col, edges.columns)))
    n_edges = edges.count()
    while True:
        coalesced = edges.coalesce(
            max(math.ceil(n_edges / EDGES_PER_TASK.of(spark)), 1)
        )
        edges = materialize(
            _relink_to_ancestors(
                materialize(map_batches(coalesced, contract_edges, edges.schema))
            )
        )
        n_edges, has_changed = edges.agg(F.count("*"), F.max("has_moved")).first()
        edges = edges.drop("has_moved")
        if not has_changed:
            return edges.toDF("node", "root")


def _relink_to_ancestors(edges: DataFrame) -> DataFrame:
    # Once materialized, both join sides are plain scans, so Spark can split the skewed partitions
    # of high-degree nodes.
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    low_parents = parents.toDF("low", "low_parent")
    is_parent_edge = F.col("low") == F.col("parent")
    relinked = _orient_edges(
        edges.join(parents, "high").join(low_parents, "low", "left"),
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
        F.coalesce("low_parent", "low"),
        (~is_parent_edge | F.isnotnull("low_parent")).alias("has_moved"),
    )
    return relinked.groupBy("high", "low").agg(F.max("has_moved").alias("has_moved"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_columns: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.select(*endpoints, *extra_columns).filter(F.col("high") != F.col("low"))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node of its component within this batch."""
    endpoints = pa.concat_arrays(edges.columns)
    columns = pa.table({"end": endpoints}).flatten().columns
    fields = [
        column.cast("int64").fill_null(-(1 << 63)).to_numpy() for column in columns
    ]
    order = np.lexsort(fields[::-1])
    is_new_node = key_change_mask(*(field[order] for field in fields))
    node_ids = np.empty(len(endpoints), dtype=np.intp)
    node_ids[order] = np.cumsum(is_new_node) - 1

    nodes = endpoints.take(order[is_new_node])
    pairs = node_ids.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], edges.schema.names
    )
