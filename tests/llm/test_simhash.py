from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from rentloom.llm import jobs
from rentloom.llm.components import EDGES_PER_TASK, connected_components
from rentloom.llm.pivots import MAX_CELL_SIZE, find_close_pairs
from rentloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rentloom.sources.tables import create_small_df
from tests.helpers import read_rows, settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_tuples,
    split_words,
)


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            fingerprint,
            min(
                i
                for i, other in fingerprints
                if i is not None and other in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_reference_on_edge_case_documents(spark):
    rng = random.Random(1)
    words = generate_text(rng, 300).split()
    rows = make_edge_case_documents()
    for doc_id in range(1000, 1040):
        words[rng.randrange(len(words))] = "drift"
        rows.append((doc_id, " ".join(words)))
    expected = [
        (doc_id, signed(fingerprint), min_id)
        for doc_id, fingerprint, min_id in reference_groups(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5

    result_df = find_near_duplicate_groups(documents(spark, rows))
    assert collect_tuples(result_df, *result_df.columns) == sort_rows(expected)


@pytest.mark.parametrize(("max_distance", "cell_size"), [(2, 40), (3, 1000)])
def test_pivot_partitioning_finds_all_close_pairs_in_dense_clusters(
    spark, max_distance, cell_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64), 0, 2**64 - 1]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    }
    expected = {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    fingerprints_df = create_small_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {MAX_CELL_SIZE: cell_size}):
        pairs = find_close_pairs(fingerprints_df, max_distance).collect()
    assert {(left.fingerprint, right.fingerprint) for left, right in pairs} == expected


@pytest.mark.parametrize("links_per_task", [1000, 10])
def test_connected_components_of_random_path_and_star_graphs(spark, links_per_task):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 300),
    ]
    conf = {EDGES_PER_TASK: links_per_task, "spark.sql.adaptive.enabled": False}
    with settings(spark, conf):
        components_df = connected_components(
            create_small_df(spark, edges, "a long, b long").repartition(8)
        )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    assert dict(components_df.collect()) == expected


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (5, "A b c d"),
        (2, "a b  c d"),
        (2, "a b  c d"),
        (None, "a b c d"),
        (2, "e f g h"),
    ]
    rows += [(None, "x y z"), (None, "x y z"), (9, None), (8, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, "a b  c d"), (2, "e f g h"), (8, ""), (None, "x y z")]
    assert collect_tuples(deduplicated_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_copies_job_formats_fingerprints_as_hex(spark, market_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(market_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_groups(rows)
    ]
    result_df = jobs.near_copies(spark, market_dir)
    assert collect_tuples(result_df, *result_df.columns) == sort_rows(expected)


def test_exact_duplicates_are_spread_across_partitions(spark):
    docs_df = documents(
        spark, [(doc_id, "all the same words") for doc_id in range(400)], partitions=8
    )
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.files.maxPartitionBytes": 1 << 20,
    }
    with settings(spark, conf):
        groups_df = find_near_duplicate_groups(docs_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = Counter(collect_tuples(groups_df, "component_id", "task"))
    assert {component for component, _ in partition_sizes} == {0}
    assert max(partition_sizes.values()) < partition_sizes.total() == 400
