from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from rentloom.llm import jobs
from rentloom.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from rentloom.llm.tiling import Tile, greedy_tiles
from rentloom.sources.tables import create_small_df
from tests.helpers import get_physical_plan, read_rows, settings
from tests.llm.corpora import documents, sort_rows, generate_text, collect_tuples

RNG = random.Random(0)
QUESTION = [f"q{i}é" for i in range(20)]
OTHER_QUESTION = generate_text(RNG, 30)

ITEMS = [(1, " ".join(QUESTION)), (1, " ".join(QUESTION)), (None, OTHER_QUESTION)]
ITEMS += [(2, None), (3, ""), (4, "too short here")]

CONTAMINATED = [
    (10, f"{generate_text(RNG, 200_000)} {' '.join(QUESTION)}"),
    (11, " ".join([*QUESTION[15:], "and", *QUESTION[5:15], "so", *QUESTION[:5]])),
    (12, "“" + ",\n".join(QUESTION).upper() + "”"),
    (13, " ".join(QUESTION[:10])),
    (None, OTHER_QUESTION),
]
CLEAN = [
    (20, " ".join(QUESTION[:9] * 3)),
    (21, " ".join(reversed(QUESTION))),
    (22, "too short here"),
    (23, None),
    (24, ""),
    (24, ""),
]


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_at(i, j):
        n = 0
        while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]:
            n += 1
        return i, j, n

    while True:
        matches = (
            match_at(i, j) for i, j in product(range(len(item)), range(len(text)))
        )
        i, j, n = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if n < min_match:
            return tiles
        item[i : i + n], text[j : j + n] = ["in item"] * n, ["in text"] * n
        tiles.append((i, j, n))


@examples(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(item, text, min_match)


def test_tiling_handles_highly_repetitive_input():
    assert greedy_tiles(np.ones(2000, np.uint64), np.ones(200_000, np.uint64), 4) == [
        (0, 0, 2000)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_detects_reordered_and_reformatted_items(spark, block_bytes):
    docs = documents(spark, CONTAMINATED + CLEAN)
    benchmark = create_small_df(spark, ITEMS, "item_id long, text string")
    with settings(spark, {BENCHMARK_BLOCK_BYTES: block_bytes}):
        matches_df = find_contamination(docs, benchmark)
        clean_df = drop_contaminated(docs, benchmark)

    summary_df = matches_df.selectExpr("doc_id", "item_id", "coverage", "tiles.length")
    assert collect_tuples(summary_df, *summary_df.columns) == [
        (10, 1, 1.0, [20]),
        (11, 1, 1.0, [5, 10, 5]),
        (12, 1, 1.0, [20]),
        (13, 1, 0.5, [10]),
        (None, None, 1.0, [30]),
    ]
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "text") == CLEAN


@pytest.mark.parametrize(("min_match", "min_coverage"), [(4, 0.5), (2, 0.8)])
def test_seed_filtering_matches_all_pairs_tiling(spark, min_match, min_coverage):
    rng, tokens = random.Random(min_match), "abcde"
    items = [rng.choices(tokens, k=rng.randint(3, 24)) for _ in range(15)]

    def make_text_from_fragments(item):
        boundaries = [0, *sorted(rng.choices(range(len(item)), k=3)), len(item)]
        fragments = [
            item[start:end]
            for start, end in pairwise(boundaries)
            if rng.random() < 0.75
        ]
        fragments += [rng.choices(tokens, k=rng.randint(0, 12)) for _ in range(3)]
        return [
            token
            for fragment in rng.sample(fragments, len(fragments))
            for token in fragment
        ]

    texts = [make_text_from_fragments(rng.choice(items)) for _ in range(80)]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = [
            Tile(*tile) for tile in sorted(brute_force_tiles(item, text, min_match))
        ]
        if (coverage := sum(tile.length for tile in tiles) / len(item)) >= min_coverage:
            expected.append(
                (doc_id, item_id, coverage, [tile._asdict() for tile in tiles])
            )

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    items = create_small_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    matches_df = find_contamination(docs, items, min_match, min_coverage)
    assert (
        collect_tuples(matches_df, *matches_df.columns) == sort_rows(expected)
        and 30 < len(expected) < 600
    )


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (CONTAMINATED[1:], [])])
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    benchmark = create_small_df(spark, items, "item_id long, text string")
    assert find_contamination(documents(spark, rows), benchmark).collect() == []


def test_corpus_is_scanned_once_without_shuffle(spark, market_dir):
    docs, benchmark = (
        jobs.read_table(spark, market_dir, t) for t in ("documents", "benchmark")
    )
    plan = get_physical_plan(find_contamination(docs, benchmark))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_job_detects_verbatim_leaks(spark, market_dir):
    pairs = product(
        read_rows(market_dir, "documents"), read_rows(market_dir, "benchmark")
    )
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc, item in pairs
        if item["text"] in doc["text"]
    }
    assert (
        set(
            collect_tuples(jobs.benchmark_leaks(spark, market_dir), "doc_id", "item_id")
        )
        == expected
    )
