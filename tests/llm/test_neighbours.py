from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.llm import jobs
from rentloom.llm.neighbours import QUERY_BLOCK_COMPONENTS, GraphIndex
from rentloom.llm.small_world import NO_NODE, SmallWorldGraph
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import create_small_df
from tests.helpers import read_rows, settings, get_shuffle_write_bytes
from tests.llm.corpora import collect_tuples, with_clashing_columns

RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def embeddings(spark, rows, element_type="float", partitions=3):
    df = create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    clashing_columns = {
        name: F.lit("mine") for name in ("shard", "block", "size", "score", "node")
    }
    return (
        with_clashing_columns(df).withColumns(clashing_columns).repartition(partitions)
    )


def brute_force_neighbours(rows, queries, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = ((i, v) for i, v in rows if i != query_id and len(v) == len(query))
        distances = {(math.dist(query, vector), i) for i, vector in candidates}
        top_k = enumerate(sorted(distances)[:k], start=1)
        results += [
            (query_id, rank, i, pytest.approx(d, rel=1e-14)) for rank, (d, i) in top_k
        ]
    return sorted(results)


def generate_points(distribution: str, n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n, 48))
    if distribution == "clusters":
        points += 30 * rng.normal(size=(40, 48))[rng.integers(40, size=n)]
    if distribution == "one crowd":
        points[::3] = points[0] + 1e-4 * points[::3]
    if distribution == "tiny with an outlier":
        points *= 1e-30
        points[7] = 1e30
    return points


@pytest.mark.parametrize(
    "kind", ["even", "clusters", "one crowd", "tiny with an outlier"]
)
def test_graph_search_has_high_recall_on_unseen_queries(kind):
    points, queries = np.split(generate_points(kind, 4100), [4000])
    actual = SmallWorldGraph.build(points, degree=16, beam=64).search(queries, beam=100)
    expected = [
        np.argsort(np.linalg.norm(points - query, axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(exact, approximate)
                for exact, approximate in zip(expected, actual)
            ]
        )
        > 0.95
    )


def test_layers_shrink_and_all_nodes_are_reachable():
    points = generate_points("clusters", 700)
    graph = SmallWorldGraph.build(points, degree=4, beam=8)
    assert [layer.shape for layer in graph.layers] == [
        (700, 8),
        (175, 4),
        (43, 4),
        (10, 4),
        (2, 4),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert (
                len(set(neighbours)) == len(neighbours) > 0 and node not in neighbours
            )
            assert max(neighbours) < len(layer)
    assert sorted(graph.search(points[:1], beam=5000)[0]) == list(range(700))


def test_search_merges_shards_and_blocks_regardless_of_partitioning(spark, tmp_path):
    points = generate_points("even", 3000).astype(np.float32)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = embeddings(spark, rows)
    index = GraphIndex.build(df, shard_components=64 * 300)
    shard_sizes = [len(ids) for (ids,) in collect_tuples(index.graphs, "ids")]
    assert (
        sum(shard_sizes) == 3000 and len(shard_sizes) == 10 and max(shard_sizes) < 360
    )

    queries_df = embeddings(spark, rows[::100])
    exact = collect_tuples(index.search_exhaustively(queries_df), *RESULT_COLUMNS)
    assert sorted(exact) == brute_force_neighbours(rows, rows[::100], 10)
    assert index.recall(df, beam=20) > 0.99

    reordered_df = embeddings(spark, rows[::-1], partitions=7)
    GraphIndex.build(reordered_df, shard_components=64 * 300).save(str(tmp_path))
    with settings(spark, {QUERY_BLOCK_COMPONENTS: 64 * 1000}):
        result_df = GraphIndex.load(spark, str(tmp_path)).search(df, beam=11)
    assert collect_tuples(result_df, *RESULT_COLUMNS) == collect_tuples(
        index.search(df, beam=11), *RESULT_COLUMNS
    )


def test_wider_beam_improves_recall(spark):
    df = embeddings(spark, list(enumerate(generate_points("even", 2000).tolist())))
    index = GraphIndex.build(df)
    queries_df = df.filter("vec_id < 50")
    assert 0.5 < index.recall(queries_df, beam=11) < 0.98 < index.recall(queries_df)


def test_search_shuffle_size_grows_sublinearly_with_shard_count(spark):
    df = materialize(
        embeddings(spark, list(enumerate(generate_points("even", 2560).tolist())))
    )
    shuffle_bytes = {}
    for n_shards in (8, 64):
        index = GraphIndex.build(df, shard_components=64 * 2560 // n_shards)
        bytes_before = get_shuffle_write_bytes(spark)
        index.search(df.filter("vec_id < 1000"))
        shuffle_bytes[n_shards] = get_shuffle_write_bytes(spark) - bytes_before
    assert shuffle_bytes[64] < 2.5 * shuffle_bytes[8]


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("k", [2, 10])
def test_search_handles_edge_case_vectors(spark, kind, k):
    valid_rows = [
        (5, [1.0, 0.0]),
        (-(2**63), [1.0, -0.0]),
        (7, [1.0, 0.0]),
        (2**63 - 1, [0.0, 1.0]),
    ]
    valid_rows += [
        (3, [0.0, -1.0]),
        (4, [2.0**100, 1.0]),
        (8, [-3.0]),
        (9, [0.5]),
        (10, [1.0] * 5000),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [math.inf],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=20),
    ]
    df = embeddings(spark, rows, kind)
    actual = collect_tuples(
        GraphIndex.build(df, shard_components=2000).search(df, k), *RESULT_COLUMNS
    )
    assert sorted(actual) == brute_force_neighbours(valid_rows, valid_rows, k)


def test_id_with_multiple_vectors_uses_minimum_distance(spark):
    df = embeddings(
        spark, [(1, [1.0]), (1, [8.0]), (2, [3.0]), (2, [7.0]), (3, [-1.0])]
    )
    actual = collect_tuples(
        GraphIndex.build(df).search(df.filter("vec_id = 1")), *RESULT_COLUMNS
    )
    assert actual == [(1, 1, 2, 1.0), (1, 2, 3, 2.0)]


def test_empty_index_or_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert GraphIndex.build(empty_df).search(single_row_df).collect() == []
    assert GraphIndex.build(single_row_df).recall(empty_df) is None


def test_update_applies_upserts_and_deletes_and_preserves_unaffected_shards(spark):
    points = generate_points("even", 420).astype(np.float32)
    points[::3] = points[0]
    initial_vectors = dict(enumerate(points[:400].tolist()))
    changes = {3: None, 4: points[401].tolist(), 400: points[1].tolist(), 999: None}
    index = GraphIndex.build(
        embeddings(spark, list(initial_vectors.items())), shard_components=64 * 50
    )
    changes_df = embeddings(spark, [*changes.items(), (None, [1.0])])
    updated = index.updated(changes_df, shard_components=64 * 50)

    final_rows = [
        (i, vector) for i, vector in (initial_vectors | changes).items() if vector
    ]
    old_graphs, new_graphs = (
        collect_tuples(version.graphs, "ids", "neighbours")
        for version in (index, updated)
    )
    assert sorted(i for ids, _ in new_graphs for i in ids) == [i for i, _ in final_rows]
    assert (
        len(old_graphs) == 8 and sum(graph in new_graphs for graph in old_graphs) >= 6
    )
    assert sorted(collect_tuples(updated.graphs, "shard")) == list(
        zip(range(updated.n_shards))
    )
    actual = collect_tuples(
        updated.search(embeddings(spark, final_rows[:12])), *RESULT_COLUMNS
    )
    assert sorted(actual) == brute_force_neighbours(final_rows, final_rows[:12], 10)


def test_small_repeated_and_empty_updates_keep_single_shard(spark):
    first = [(1, [1.0]), (2, [2.0, 1.0])]
    second = [(3, [0.1]), (4, [0.1, 0.2])]
    index = GraphIndex.build(embeddings(spark, []))
    for rows, element_type in (
        (first, "float"),
        (second + first[:1], "double"),
        ([], "float"),
    ):
        index = index.updated(embeddings(spark, rows, element_type))
    assert index.n_shards == 1
    actual = collect_tuples(
        index.search(embeddings(spark, first + second, "double")), *RESULT_COLUMNS
    )
    assert sorted(actual) == brute_force_neighbours(first + second, first + second, 10)


def test_nearest_embeddings_job_has_high_recall(spark, market_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(market_dir, "embeddings")
    ]
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    actual = collect_tuples(jobs.nearest_embeddings(spark, market_dir), *RESULT_COLUMNS)
    assert len(actual) == len(expected) and sum(
        row in expected for row in actual
    ) >= 0.9 * len(expected)
