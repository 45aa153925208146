"""Learn short, readable rules from labelled rows, and apply them as one CASE WHEN expression.

Sequential covering grows a conjunction of thresholds on two thirds of the examples, prunes it on
the rest, removes the covered examples and repeats (Cohen, 1995).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.llm.arrays import key_change_mask

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each match rows of the target class."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        examples: Examples,
        is_target: np.ndarray,
        min_precision: float = 0.8,
        min_support: int = 3,
    ) -> DecisionList:
        """Add rules until one falls below ``min_precision`` on the pruning set or ``min_support``.

        The examples should be in random order. No rules are learned unless both classes occur.
        """
        rules = []
        is_remaining = np.ones(len(is_target), dtype=bool)
        while (is_remaining & is_target).any():
            prune_mask = np.zeros_like(is_remaining)
            for class_mask in (is_target, ~is_target):
                prune_mask[np.flatnonzero(is_remaining & class_mask)[2::3]] = True
            conditions = _grow_rule(examples, is_target, is_remaining & ~prune_mask)
            if not conditions:
                break
            rule, precision = _prune_rule(conditions, examples, is_target, prune_mask)
            is_covered = is_remaining & rule.holds(examples)
            if (
                precision < min_precision
                or (is_covered & is_target).sum() < min_support
            ):
                break
            rules.append(rule)
            is_remaining &= ~is_covered
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def _grow_rule(
    examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Add the highest-gain condition until the rule is pure or no condition has positive gain."""
    conditions = []
    while not is_target[mask].all():
        splits = (
            _find_best_split(name, examples[name][mask], is_target[mask])
            for name in examples
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(examples)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative margin and condition of the split with the highest FOIL gain."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_below = np.flatnonzero(key_change_mask(values))[1:]
    if not len(n_below):
        return 0.0, 0.0, None
    targets_below = np.cumsum(is_target[order])[n_below - 1]
    n_covered = np.stack((n_below, len(values) - n_below))
    n_targets = np.stack((targets_below, is_target.sum() - targets_below))
    gains = n_targets * np.log2(np.maximum(n_targets, 1) / n_covered / is_target.mean())
    is_above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[n_below[split_idx] - 1 : n_below[split_idx] + 1].tolist()
    margin = (high - low) / (abs(high) + abs(low))
    # The midpoint of adjacent floating-point numbers may round up to the higher one.
    threshold = min((low + high) / 2, math.nextafter(high, low))
    return gains.max(), margin, Condition(feature, bool(is_above), threshold)


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_target: np.ndarray,
    mask: np.ndarray,
) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the best precision on ``mask``, and that precision."""

    def score_prefix(n_conditions: int) -> tuple[Rule, float]:
        rule = Rule(tuple(conditions[:n_conditions]))
        labels = is_target[mask & rule.holds(examples)]
        return rule, labels.mean() if len(labels) else 0.0

    return max(
        map(score_prefix, range(1, len(conditions) + 1)), key=operator.itemgetter(1)
    )
