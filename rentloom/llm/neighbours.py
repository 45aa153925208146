"""Approximate nearest neighbour search by Euclidean distance, with one small-world graph per shard.

Rows are hash-partitioned into shards, so frequent vectors or ids do not cause skew. The stored
graphs are never shuffled: queries are broadcast in blocks of bounded size, and Spark merges the
per-shard results. Shards are searched in growing waves, each pruned by the top-k distances found so
far. Work scales with queries times shards, but shuffle size barely grows with the shard count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentloom.limits import Limit
from rentloom.llm import arrays
from rentloom.llm.batches import Batches, map_batches
from rentloom.llm.small_world import SmallWorldGraph
from rentloom.operators.lookup import Lookup
from rentloom.operators.ordered import with_row_number
from rentloom.parallel import map_concurrently
from rentloom.sources import files
from rentloom.sources.scratch import ScratchSpace, materialize, create_scratch_folder
from rentloom.sources.tables import create_small_df

# Vector components per shard: 16,384 vectors of dimension 64. Building uses 100 bytes per component.
SHARD_COMPONENTS = 1 << 20

# Query vector components per broadcast block, at 4 or 8 bytes each.
QUERY_BLOCK_COMPONENTS = Limit("spark.rentloom.llm.queryBlockComponents", 1 << 22)

# Minimum effective vector size, since a node's edges use about as much memory as this many components.
_MIN_COMPONENTS = 64

# An update rebuilds shards below this fill ratio. When a build creates several shards, each is
# about half full or more.
_MIN_FILL_RATIO = 1 / 3

# Each wave multiplies the cumulative number of searched shards by this factor.
_WAVE_GROWTH = 8

# Caps on the queries per graph search batch and the array elements held while reranking.
_QUERIES_AT_ONCE = 1 << 10
_DIFFERENCES_AT_ONCE = 1 << 21

_GRAPH_SCHEMA = """
    shard int, size int, components {}, neighbours array<int>, n_ids array<int>, ids array<long>
"""
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A vector index stored as one row of flat arrays per ``shard`` and vector ``size``."""

    graphs: DataFrame
    n_shards: int
    degree: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 16,
        beam: int = 64,
        shard_components: int = SHARD_COMPONENTS,
    ) -> GraphIndex:
        """Index ``vec_id`` and ``embedding``. Each node links to ``degree`` of ``beam`` candidates.

        A row is skipped if its id is null, or if its vector is null, empty or zero, or has a null
        or non-finite component. Rows are deduplicated, and other columns are ignored. The same
        rows give the same index on any cluster, and empty input gives an empty index.
        """
        if not 2 <= degree <= beam:
            raise ValueError("degree must be at least 2 and at most beam")
        vectors = _filter_valid_embeddings(embeddings)
        n_shards = _count_partitions(vectors, shard_components)
        schema = _GRAPH_SCHEMA.format(
            vectors.schema["embedding"].dataType.simpleString()
        )
        graphs = (
            vectors.distinct()
            .withColumn("shard", _hash_partition_id(n_shards))
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "size")
            .applyInArrow(lambda table: _build_graph(table, degree, beam), schema)
        )
        return cls(materialize(graphs, free_shuffles=True), n_shards, degree)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GraphIndex:
        layout = files.read_json(spark, f"{path}/layout.json")
        return cls(spark.read.parquet(f"{path}/graphs"), **layout)

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        self.graphs.write.option("maxRecordsPerFile", 1).parquet(f"{path}/graphs")
        layout = {"n_shards": self.n_shards, "degree": self.degree}
        files.write_json(self.graphs.sparkSession, f"{path}/layout.json", layout)

    def updated(
        self,
        changes: DataFrame,
        beam: int = 64,
        shard_components: int = SHARD_COMPONENTS,
    ) -> GraphIndex:
        """Return a new index with ``changes`` upserted by ``vec_id``.

        New ids are inserted and existing ids have all their vectors replaced. An id with no valid
        vector (for example, only a null one) is deleted. The operation is idempotent.

        Only shards that contain a changed id or are under a third full are rebuilt, so small
        updates do not accumulate small shards that every search must scan. The other graphs are
        copied unchanged, and this index remains usable.
        """
        changed_ids = changes.select(
            F.col("vec_id").cast("long"), F.lit(True).alias("is_changed")
        )
        changed_ids = Lookup.of(changed_ids.distinct(), ["vec_id"])
        indexed_ids = self.graphs.select(
            "shard", "size", F.explode("ids").alias("vec_id")
        )
        is_reusable = (F.count("is_changed") == 0) & (
            F.sum(_effective_vector_size()) >= _MIN_FILL_RATIO * shard_components
        )
        shards = (
            changed_ids.attach(indexed_ids)
            .groupBy("shard")
            .agg(is_reusable.alias("stays"))
        )
        reused_shards = materialize(shards.filter("stays").select("shard"))
        graphs = Lookup.of(with_row_number(reused_shards, ["shard"]), ["shard"]).attach(
            self.graphs
        )

        schema = f"vec_id long, embedding {graphs.schema['components'].dataType.simpleString()}"
        to_reindex = map_batches(
            graphs.filter(F.isnull("ordinal")), _extract_graph_vectors, schema
        )
        to_reindex = (
            changed_ids.attach(to_reindex)
            .filter(F.isnull("is_changed"))
            .drop("is_changed")
        )
        with ScratchSpace() as scratch:
            embeddings = materialize(
                to_reindex.unionByName(_filter_valid_embeddings(changes).drop("size"))
            )
            rebuilt = GraphIndex.build(embeddings, self.degree, beam, shard_components)
        new_shard_id = (F.col("ordinal") + rebuilt.n_shards - 1).cast("int")
        reused_graphs = (
            graphs.filter(F.isnotnull("ordinal"))
            .withColumn("shard", new_shard_id)
            .drop("ordinal")
        )
        updated_graphs = materialize(rebuilt.graphs.unionByName(reused_graphs))
        scratch.release()
        return GraphIndex(
            updated_graphs, rebuilt.n_shards + reused_shards.count(), self.degree
        )

    def search(self, queries: DataFrame, k: int = 10, beam: int = 256) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries use the same columns and validation as indexed rows. A query never matches its own
        id or a vector of another dimension, and returns fewer than ``k`` rows only if no more
        exist. ``score`` is the distance between the original vectors in double precision. Ties go
        to the smaller id, and an id with several vectors is scored by its nearest one. A wider
        ``beam`` improves recall.
        """
        return self._nearest(
            queries, k, partial(_make_beam_search, self.degree, max(beam, k + 1))
        )

    def search_exhaustively(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the exact neighbours by brute force, in the same format as :meth:`search`."""
        return self._nearest(queries, k, _make_exhaustive_search)

    def recall(self, queries: DataFrame, k: int = 10, beam: int = 256) -> float | None:
        """Return the recall@k of :meth:`search`, or None if there are no true neighbours."""
        retrieved = self.search(queries, k, beam).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined = self.search_exhaustively(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.avg(F.zeroifnull("hit"))).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, proposer: _CandidateSearchFactory
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        spark, queries = queries.sparkSession, materialize(
            _filter_valid_embeddings(queries).distinct()
        )
        n_blocks = _count_partitions(queries, QUERY_BLOCK_COMPONENTS.of(spark))
        results_dir = create_scratch_folder(spark)

        def search_block(block_id: int) -> None:
            block = queries.filter(_hash_partition_id(n_blocks) == block_id).toArrow()
            with ScratchSpace() as scratch:
                self._answer_in_waves(block, k, proposer).write.parquet(
                    f"{results_dir}/block={block_id}"
                )
            scratch.release()

        map_concurrently(spark, search_block, range(n_blocks))
        return _merge_top_k(spark.read.parquet(results_dir), k)

    def _answer_in_waves(
        self, block: pa.Table, k: int, proposer: _CandidateSearchFactory
    ) -> DataFrame:
        spark = self.graphs.sparkSession
        top_k = create_small_df(spark, [], f"{_RESULT_SCHEMA}, rank int")
        n_searched = 0
        while n_searched < self.n_shards:
            kth_neighbours = top_k.filter(F.col("rank") == k).toArrow()
            radii = kth_neighbours["score"].take(
                pc.index_in(block["vec_id"], kth_neighbours["query_id"])
            )
            broadcast_block = spark.sparkContext.broadcast(
                block.append_column("radius", radii)
            )

            first_shard = n_searched
            n_searched = max(n_searched, 1) * _WAVE_GROWTH
            wave_graphs = self.graphs.filter(
                F.col("shard").between(first_shard, n_searched - 1)
            )
            candidates = map_batches(
                wave_graphs,
                partial(_search_graphs, broadcast_block, k, proposer),
                _RESULT_SCHEMA,
            )
            top_k = materialize(
                _merge_top_k(candidates.unionByName(top_k.drop("rank")), k)
            )
            broadcast_block.destroy()
        return top_k


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.agg(F.min("score").alias("score")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)
    return embeddings.filter(F.isnotnull("vec_id") & is_valid).select(
        F.col("vec_id").cast("long"),
        F.size(vector).alias("size"),
        vector.alias("embedding"),
    )


def _effective_vector_size() -> Column:
    return F.greatest("size", F.lit(_MIN_COMPONENTS))


def _count_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    total = vectors.agg(F.sum(_effective_vector_size())).first()[0]
    return math.ceil((total or 1) / components_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_partitions)).cast("int")


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


class _Graph(NamedTuple):
    """A graph with one node per distinct vector: the vectors, edges and concatenated ids."""

    components: np.ndarray
    neighbours: np.ndarray
    n_ids: np.ndarray
    ids: np.ndarray


# Takes a graph and returns a function that finds candidate nodes for each query in a batch.
_CandidateSearchFactory = Callable[[_Graph], Callable[[np.ndarray], np.ndarray]]


def _build_graph(table: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build one graph. Duplicate vectors share a node, or they would only link to each other."""
    # Adding zero normalizes -0.0 to 0.0, so equal vectors have equal bytes.
    vectors = _to_embedding_matrix(table) + 0.0
    ids = table["vec_id"].to_numpy()
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, unique_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    permutation = np.argsort(arrays.mix64(np.arange(1, len(unique_indices) + 1)))
    vectors = vectors[unique_indices[permutation]]
    nodes = np.argsort(permutation)[inverse]

    order = np.lexsort((ids, nodes))
    order = order[arrays.key_change_mask(nodes[order], ids[order])]
    neighbours = SmallWorldGraph.build(vectors, degree, beam).neighbours
    graph = _Graph(
        vectors, neighbours, np.bincount(nodes[order]).astype(np.int32), ids[order]
    )
    list_columns = (
        pa.ListArray.from_arrays([0, values.size], values.ravel()) for values in graph
    )
    key_columns = {name: table[name][:1] for name in ("shard", "size")}
    return pa.table(key_columns | dict(zip(graph._fields, list_columns)))


def _extract_graph_vectors(batches: Batches) -> Batches:
    """Yield the ids and vectors that the graphs were built from."""
    for row in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        components = row["components"].flatten()
        n_ids = row["n_ids"].flatten().to_numpy()
        offsets = np.arange(len(n_ids) + 1) * row["size"][0].as_py()
        nodes = np.repeat(np.arange(len(n_ids)), n_ids)
        vectors = pa.ListArray.from_arrays(offsets, components).take(nodes)
        yield pa.record_batch({"vec_id": row["ids"].flatten(), "embedding": vectors})


def _make_beam_search(
    degree: int, beam: int, graph: _Graph
) -> Callable[[np.ndarray], np.ndarray]:
    return partial(
        SmallWorldGraph(graph.components, degree, graph.neighbours).search, beam=beam
    )


def _make_exhaustive_search(graph: _Graph) -> Callable[[np.ndarray], np.ndarray]:
    nodes = np.arange(len(graph.n_ids))
    return lambda queries: np.broadcast_to(nodes, (len(queries), len(nodes)))


def _search_graphs(
    block: Broadcast, k: int, proposer: _CandidateSearchFactory, batches: Batches
) -> Batches:
    for row in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        components, *other_fields = (
            row[name].flatten().to_numpy() for name in _Graph._fields
        )
        graph = _Graph(components.reshape(-1, row["size"][0].as_py()), *other_fields)
        find_candidates = proposer(graph)
        queries = block.value
        queries = queries.filter(pc.equal(queries["size"], row["size"][0]))
        for offset in range(0, queries.num_rows, _QUERIES_AT_ONCE):
            query_batch = queries.slice(offset, _QUERIES_AT_ONCE)
            yield from _rerank_candidates(
                graph,
                query_batch,
                find_candidates(_to_embedding_matrix(query_batch)),
                k,
            )


def _rerank_candidates(
    graph: _Graph, queries: pa.Table, candidates: np.ndarray, k: int
) -> Batches:
    """Yield each query's top ``k`` ids by exact distance among the candidates within its radius."""
    query_vectors = _to_embedding_matrix(queries).astype(np.float64)
    query_ids = queries["vec_id"].to_numpy()
    radii = queries["radius"].fill_null(math.inf).to_numpy()
    # A node's ids tie on distance, so only the first k + 1 are needed (one may be the query's own).
    id_offsets = arrays.lengths_to_offsets(graph.n_ids)
    n_ids = np.minimum(graph.n_ids, k + 1)

    chunk_size = max(
        _DIFFERENCES_AT_ONCE // (candidates.shape[1] * max(query_vectors.shape[1], k)),
        1,
    )
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_vectors), chunk_size)
    ):
        diffs = graph.components[candidates[chunk]] - query_vectors[chunk, None]
        scores = np.sqrt(np.square(diffs).sum(axis=2))
        in_radius = scores <= radii[chunk, None]
        nodes = candidates[chunk][in_radius]
        matched_query_ids = query_ids[chunk][np.nonzero(in_radius)[0]]
        ids = graph.ids[arrays.concat_ranges(id_offsets[nodes], n_ids[nodes])]
        yield _select_top_k(
            matched_query_ids.repeat(n_ids[nodes]),
            ids,
            scores[in_radius].repeat(n_ids[nodes]),
            k,
        )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((scores, ids, query_ids))
    order = order[
        arrays.key_change_mask(query_ids[order], ids[order]) & (query_ids != ids)[order]
    ]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    starts, counts = arrays.runs(query_ids[order])
    top = order[arrays.concat_ranges(starts, np.minimum(counts, k))]
    return pa.record_batch(
        {"query_id": query_ids[top], "vec_id": ids[top], "score": scores[top]}
    )
