from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentloom.llm import jobs
from rentloom.llm.decision_list import Condition, DecisionList, Rule, _find_best_split
from rentloom.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from rentloom.sources.tables import create_small_df
from tests.helpers import read_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_tuples,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (900, "a #b\n \n \na #b\na #b\r\n\n\na #b <$>\n \n "),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows), DecisionList())
    expected = ((doc_id, *reference_quality_metrics(text)) for doc_id, text in rows)
    assert collect_tuples(
        evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ) == sort_rows((*row, not row[-1]) for row in expected)


def test_sequential_covering_learns_two_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples(n):
        x = {name: rng.random(n) for name in ("a", "b", "c", "noise")}
        return x, (x["a"] > 0.8) | ((x["b"] <= 0.3) & (x["c"] > 0.6))

    train_features, labels = generate_examples(4000)
    model = DecisionList.learn(train_features, labels ^ (rng.random(4000) < 0.03))
    test_features, labels = generate_examples(4000)
    predicted = np.any([rule.holds(test_features) for rule in model.rules], axis=0)
    assert (predicted == labels).mean() > 0.98
    assert sum(len(rule.conditions) for rule in model.rules) <= 6


@given(st.lists(st.tuples(st.integers(-5, 5), st.booleans()), min_size=1))
def test_best_split_matches_brute_force(examples):
    values, is_target = map(np.array, zip(*examples, (0.5, True)))

    def compute_gain(is_covered):
        true_positives = (is_covered & is_target).sum()
        return true_positives and true_positives * math.log2(
            true_positives / is_covered.sum() / is_target.mean()
        )

    thresholds = np.unique(values)[:-1]
    best_gain = max(
        compute_gain(mask)
        for threshold in thresholds
        for mask in (values <= threshold, values > threshold)
    )
    reported_gain, _, condition = _find_best_split("x", values, is_target)
    assert (
        reported_gain,
        compute_gain(condition.holds({"x": values})),
    ) == pytest.approx((best_gain, best_gain))


def test_single_class_labels_produce_no_rules():
    for label in (False, True):
        assert (
            DecisionList.learn({"a": np.arange(30.0)}, np.full(30, label)).rules == ()
        )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            Rule(
                (Condition("n_words", True, 20), Condition("digit_share", False, 0.5))
            ),
            Rule((Condition("n_words", True, 15),)),
        )
    )
    docs_df = documents(
        spark, [(n, generate_text(random.Random(n), n)) for n in (9, 15, 20, 21)]
    )
    assert dict(
        collect_tuples(evaluate_quality(docs_df, rules), "doc_id", "rejected_by")
    ) == {
        9: None,
        15: None,
        20: "n_words > 15",
        21: "n_words > 20 AND digit_share <= 0.5",
    }
    assert collect_tuples(drop_low_quality(docs_df, rules), "doc_id", "kept") == [
        (15, "mine")
    ]


def test_training_ignores_invalid_labels(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40, "0123456789" if i < 12 else "abcdefghij"))
        for i in range(30)
    ]
    labels = [(i, int(i >= 12)) for i in range(30)] * 2
    labels += [
        (None, 0),
        (20, None),
        (21, 0),
        (40, 0),
        *((i, 0) for i in range(100, 400)),
    ]
    docs_df = documents(spark, [*rows, rows[0], (40, None), (None, "")])
    model = learn_quality_rules(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    assert list(map(str, model.rules)) == ["digit_share > 0.5"]


def test_repeated_word_rule_keeps_long_text_with_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(f"{word} {word}" for word in generate_text(rng, 20).split()))
        for i in range(15)
    ]
    rows += [(i, generate_text(rng, 40)) for i in range(15, 40)] + [
        (40, generate_text(rng, 30_000, "abcd"))
    ]
    docs_df = documents(spark, rows)
    labels = [(i, int(i >= 15)) for i in range(40)]
    filtered_df = drop_low_quality(
        docs_df,
        learn_quality_rules(docs_df, create_small_df(spark, labels, LABELS_SCHEMA)),
    )
    assert collect_tuples(filtered_df, "doc_id") == [(i,) for i in range(15, 41)]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    rules = learn_quality_rules(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert rules == DecisionList() and evaluate_quality(docs_df, rules).collect() == []


def test_predicts_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    evaluated_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter(~is_held_out))
    )
    held_out_df = evaluated_df.join(labels_df, "doc_id").filter(
        is_held_out & ~F.col("base_failed")
    )
    confusion_matrix = Counter(collect_tuples(held_out_df, "quality", "kept"))
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]


def test_quality_verdicts_job_evaluates_every_document(spark, market_dir):
    result_df = jobs.quality_verdicts(spark, market_dir)
    docs = read_rows(market_dir, "documents")
    actual = collect_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "rejected_by", "kept"
    )
    expected = sort_rows(
        (doc["doc_id"], *reference_quality_metrics(doc["text"])) for doc in docs
    )
    assert [row[:-2] for row in actual] == expected
    assert all(
        is_kept == (not base_failed and rule is None)
        for *_, base_failed, rule, is_kept in actual
    )
