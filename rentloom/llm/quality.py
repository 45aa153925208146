"""Evaluate document quality with two fixed base rules, then with rules learned from labels."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.decision_list import DecisionList
from rentloom.llm.text_statistics import STATISTICS, text_statistics
from rentloom.operators.sampling import Holdout, sampling_hash
from rentloom.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features available to the rules besides word count, as (numerator, denominator). None drifts with
# text length, so rules learned on typical texts do not penalize very long ones.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 42
) -> DecisionList:
    """Learn rules to reject documents that pass the base rules but are labelled ``quality`` 0.

    The rules are fitted on a seeded sample of at most ``max_examples`` labelled documents. Labels
    with a null id or quality, or with no matching document, are ignored. A document with
    conflicting labels counts as good. Unless both classes are present, the decision list is empty
    and rejects nothing.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 0).alias("is_poor"))
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    fraction = Fraction(max_examples, max(matched_labels.count(), max_examples))
    sample = matched_labels.filter(
        Holdout.draw(matched_labels, "doc_id", fraction, seed).is_validation
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    stats = text_statistics("text")
    features = _features(stats)
    features_df = labelled.select(
        sampling_hash("doc_id", seed).alias("number"),
        "is_poor",
        _fails_base_rules(stats).alias("base_failed"),
        *(value.alias(name) for name, value in features.items()),
    )
    # Duplicate ids can fan out the join, so apply the limit again.
    examples = features_df.orderBy(*features_df.columns).limit(max_examples).toArrow()
    passes_base = np.logical_not(examples["base_failed"].to_numpy())
    feature_values = {name: examples[name].to_numpy()[passes_base] for name in features}
    return DecisionList.learn(
        feature_values, examples["is_poor"].to_numpy()[passes_base]
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :func:`text_statistics` counts, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules if it has under 10 words, or over 20% of its words are in repeats.
    Otherwise ``rejected_by`` is the first matching learned rule, and the text is kept if none match.

    Null and empty texts have zero counts and fail the base rules. Texts are never truncated. Rows
    are evaluated independently, regardless of ids or duplicates. The new columns overwrite any with
    the same name. Empty input returns an empty result.
    """
    stats = text_statistics("text")
    return docs.withColumns(
        {name: stats[name] for name in STATISTICS} | _verdict_columns(stats, rules)
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with their original columns."""
    return docs.filter(_verdict_columns(text_statistics("text"), rules)["kept"])


def _verdict_columns(stats: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(stats)
    first_match = rules.first_match(_features(stats))
    return {
        "base_failed": base_failed,
        "rejected_by": F.when(~base_failed, first_match),
        "kept": ~base_failed & first_match.isNull(),
    }


def _fails_base_rules(stats: Column) -> Column:
    too_repetitive = 100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    return (stats.n_words < MIN_WORDS) | too_repetitive


def _features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[numerator] / F.greatest(stats[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": stats.n_words.cast("double"), **ratios}
