from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentloom.llm import jobs
from rentloom.llm.block_index import BlockIndex, FenwickTree
from rentloom.llm.infilling import UNIT_KINDS, Sentinels, fill_in_middle
from tests.helpers import read_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_tuples,
)

PATTERNS = {"word": "[A-Za-z]+|[^A-Za-z]", "code_point": "(?s)."}


def reference_infill(
    doc_id, text, seed=1, percent=90, spm_percent=20, unit="word"
) -> tuple:
    """Compute the expected unit count, form, lengths and output from a full list of units."""
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1))
def test_fenwick_tree_prefix_sums_and_search_match_linear_scan(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (tree.before(np.arange(len(prefix_sums))) == prefix_sums).all()
    expected_rows = np.repeat(np.arange(len(counts)), [count for count, _ in counts])
    rows, actual_sums = tree.find(0, np.arange(len(expected_rows)))
    assert (rows == expected_rows).all() and (
        actual_sums == prefix_sums[expected_rows]
    ).all()


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"a é日\x00", "Z" * 127, "b" * 300, "😀" * 33])))
def test_block_index_locates_units_across_block_boundaries(parts):
    text = "".join(parts)
    data = np.frombuffer(text.encode(), np.uint8)
    index = BlockIndex(data, UNIT_KINDS["word"])
    starts = [unit.start() for unit in re.finditer(PATTERNS["word"], text)]
    assert index.code_points_before(np.arange(len(starts))).tolist() == starts
    assert index.counts_before(np.array([len(data)])).tolist() == [
        [len(starts), len(text)]
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"seed": 7, "percent": 100, "spm_percent": 50, "unit": "code_point"}],
)
def test_edge_case_documents_match_reference_and_round_trip(spark, options):
    rng = random.Random(2)
    rows = make_edge_case_documents() + [
        (1000, "word é😀 " * 500_000),
        (1001, "x" * 2_000_000),
    ]
    rows += [
        (2000 + i, "".join(rng.choices("<<PSM>>é\n", k=i % 12))) for i in range(600)
    ]
    result = fill_in_middle(
        documents(spark, rows).withColumn("form", F.lit(0)), **options
    )
    result = result.withColumn(
        "restored", Sentinels().restore(F.col("output"), F.col("form"))
    )
    added_columns = "n_units", "form", "prefix_chars", "middle_chars", "output"
    assert collect_tuples(
        result, "doc_id", *added_columns, "restored", "row"
    ) == sort_rows(
        (i, *reference_infill(i, text, **options), text or "", "mine")
        for i, text in rows
    )


def test_custom_sentinels_round_trip(spark):
    sentinels = Sentinels("<fim_prefix>", "<fim_suffix>", "<fim_middle>")
    docs = documents(spark, [(i, "a <P> b, c") for i in range(30)])
    result = fill_in_middle(docs, percent=100, sentinels=sentinels)
    result = result.withColumn(
        "restored", sentinels.restore(F.col("output"), F.col("form"))
    )
    assert set(collect_tuples(result, "form", "restored")) == {
        (f, "a <P> b, c") for f in ("psm", "spm")
    }


@pytest.mark.parametrize("prefix", ["<S>", "", "|P|", ">P]"])
def test_rejects_ambiguous_sentinels(prefix):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(prefix)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_job_digests_match_reference(spark, market_dir):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_rows(market_dir, "documents"):
        *split_metadata, output = reference_infill(row["doc_id"], row["text"])
        expected.append(
            (
                row["doc_id"],
                *split_metadata,
                compute_digest(output),
                compute_digest(row["text"]),
            )
        )
    result = jobs.infilling_examples(spark, market_dir)
    assert collect_tuples(result, *result.columns) == sort_rows(expected)
