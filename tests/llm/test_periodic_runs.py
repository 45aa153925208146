from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm.jobs import summarize_periodic_runs
from rentloom.llm.maximal_pairs import longest_common_prefixes, find_runs, suffix_array
from rentloom.llm.periodic_runs import collapse_periodic_runs
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_tuples,
    split_words,
)

# Repeat short sequences from a small vocabulary to produce nested and overlapping runs.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 5), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=4).map(
        lambda parts: [word for part, repeats in parts for word in part * repeats][:300]
    ),
)


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) runs by checking every period at every position."""
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.pad(word_ids[period:] == word_ids[:-period], 1)
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def brute_force_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapsed_text
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


@settings(deadline=None, max_examples=500)
@given(REPETITIVE_SEQUENCES, st.integers(1, 8), st.integers(2, 5))
def test_find_runs_matches_brute_force(words, min_words, min_repeats):
    actual = find_runs(np.array([*words, 9]), min_words, min_repeats)
    assert actual == brute_force_runs(words, min_words, min_repeats)


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_suffix_array_and_lcp_match_brute_force(words):
    words = [*words, 9]
    suffixes = suffix_array(np.array(words))
    assert suffixes.tolist() == sorted(range(len(words)), key=lambda i: words[i:])
    lcp_lengths = [
        [a == b for a, b in zip(words[left:], words[right:])].index(False)
        for left, right in zip(suffixes, suffixes[1:])
    ]
    actual = zip(*longest_common_prefixes(np.array(words), suffixes, 2))
    assert list(actual) == [(i, n) for i, n in enumerate(lcp_lengths) if n >= 2]


def test_finds_dense_runs_in_fibonacci_word():
    previous, words = [0], [0, 1]
    while len(words) < 2000:
        previous, words = words, words + previous
    assert find_runs(np.array([*words, 9]), 2, 2) == brute_force_runs(words, 2, 2)


def test_finds_identical_runs_separated_by_many_distinct_words():
    words = [
        word for separator in range(1, 20_000) for word in (0, 0, 0, 0, 0, 0, separator)
    ]
    assert find_runs(np.array(words), 6, 4) == [
        (start, 6, 1) for start in range(0, len(words), 7)
    ]


def test_summary_matches_brute_force_on_edge_case_documents(spark):
    rng = random.Random(3)
    rows = make_edge_case_documents() + [
        (1000, "x " * 6 + "y " * 6),
        (1001, ("a " * 6 + "b\n") * 6),
    ]
    rows += [(2000 + i, " ".join(rng.choices("ab", [5, 1], k=80))) for i in range(50)]
    summary_df = summarize_periodic_runs(documents(spark, rows))
    expected = (brute_force_summary(doc_id, split_words(text)) for doc_id, text in rows)
    assert collect_tuples(summary_df, *summary_df.columns) == sort_rows(expected)


def test_collapse_preserves_other_whitespace_and_columns(spark):
    rows = [(1, " so\tno  no no\nno no no  way "), (2, "a b " * 4 + "a\n")]
    rows += [(3, "no " * 5), (4, None)]
    result_df = collapse_periodic_runs(documents(spark, rows, partitions=1))
    assert collect_tuples(result_df, "doc_id", "runs", "kept_text", "start") == [
        (1, [{"start": 1, "length": 6, "period": 1}], " so\tno  way ", "mine"),
        (2, [{"start": 0, "length": 9, "period": 2}], "a b", "mine"),
        (3, [], "no " * 5, "mine"),
        (4, [], None, "mine"),
    ]


def test_very_long_texts_and_periods(spark):
    page = generate_text(random.Random(0), 200_000)
    rows = [(1, "ha " * 500_000), (2, " ".join(["Intro", *[page] * 5]))]
    assert collect_tuples(
        collapse_periodic_runs(documents(spark, rows)), "runs", "kept_text"
    ) == [
        ([{"start": 0, "length": 500_000, "period": 1}], "ha"),
        ([{"start": 1, "length": 1_000_000, "period": 200_000}], f"Intro {page}"),
    ]


def test_summary_handles_empty_input_and_avoids_shuffle(spark, market_dir):
    assert summarize_periodic_runs(documents(spark, [])).collect() == []
    docs_df = spark.read.parquet(f"{market_dir}/documents.parquet")
    plan = get_physical_plan(summarize_periodic_runs(docs_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
