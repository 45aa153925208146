"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import math
import os
import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from rentloom.limits import ROWS_PER_SLICE
from rentloom.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preference_turns,
    format_preferences,
    format_sided_preferences,
)
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import create_small_df
from tests.helpers import (
    get_physical_plan,
    collect_rows,
    settings,
    get_shuffle_write_bytes,
)
from tests.llm.corpora import with_clashing_columns

TEMPLATE = ChatTemplate(before_role="[", after_role="]", end_mark="$", after_turn=";")
LONG_TEXT = "é" * 200_000

CHOSEN = {
    1: [
        (0, "user", "Hi"),
        (1, "assistant", "Yes"),
        (2, "user", "😀?"),
        (3, "assistant", "Good"),
    ],
    2: [
        (0, "user", "Q"),
        (1, "assistant", "A"),
        (2, "user", "😀"),
        (3, "assistant", "Same"),
    ],
    3: [(0, "user", "Q"), (0, "user", "Q"), (1, "assistant", "A")],
    4: [(1, "assistant", "b"), (1, "assistant", "a"), (None, None, None)],
    5: [(0, "assistant", LONG_TEXT)],
    None: [(0, "user", "stray")],
}
REJECTED = {
    1: [*CHOSEN[1][:3], (3, "assistant", "Goodish")],
    2: [(0, "user", "Q"), (1, "assistant", "B"), *CHOSEN[2][2:]],
    3: [(0, "user", "Q"), (1, "assistant", "A")],
    4: [(None, None, None), (1, "assistant", "a")],
    6: [(0, "assistant", None)],
}

# The prompt, both completions, and the text spans selected by each completion's loss mask.
EXPECTED = {
    1: (
        "[user]Hi$;[assistant]Yes$;[user]😀?$;",
        "[assistant]Good$;",
        "[assistant]Goodish$;",
        ["Good$"],
        ["Goodish$"],
    ),
    2: (
        "[user]Q$;",
        "[assistant]A$;[user]😀$;[assistant]Same$;",
        "[assistant]B$;[user]😀$;[assistant]Same$;",
        ["A$", "Same$"],
        ["B$", "Same$"],
    ),
    3: ("[user]Q$;[assistant]A$;", "", "", [], []),
    4: ("[unknown]$;[assistant]a$;", "[assistant]b$;", "", ["b$"], []),
    5: ("", f"[assistant]{LONG_TEXT}$;", "", [f"{LONG_TEXT}$"], []),
    6: ("", "", "[assistant]$;", [], ["$"]),
}


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    df = create_small_df(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    return with_clashing_columns(df).repartition(3)


def as_pair(row) -> tuple:
    loss_spans = (
        [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]
        for side in SIDES
    )
    return row["prompt"], row["chosen"], row["rejected"], *loss_spans


def reference_pair(conv_id, *sides) -> dict:
    """Build the expected output row from a pair's chosen and rejected turns."""

    def normalize_turns(side):
        unique_turns = {
            (-math.inf if n is None else n, r or "unknown", t or "") for n, r, t in side
        }
        return [turn[1:] for turn in sorted(unique_turns)]

    def render_turns(turns):
        text, mask = "", []
        for role, content in turns:
            start = len(text) + len(role) + 2
            text = f"{text}[{role}]{content}$;"
            mask += [{"start": start, "end": len(text) - 1}] * (role == "assistant")
        return text, mask

    prompt = os.path.commonprefix(list(map(normalize_turns, sides)))
    row = {
        "conv_id": conv_id,
        "n_prompt_turns": len(prompt),
        "prompt": render_turns(prompt)[0],
    }
    for name, side in zip(SIDES, sides):
        row[name], row[f"{name}_mask"] = render_turns(
            normalize_turns(side)[len(prompt) :]
        )
    return row | {"is_trainable": bool(row["chosen_mask"] and row["rejected_mask"])}


def random_pairs(n_pairs: int) -> list[dict]:
    """Generate chosen and rejected conversations with a shared prefix and independent turn numbering."""
    rng, sides = random.Random(0), [{}, {}]

    def generate_turns(n):
        roles = rng.choices(["user", "assistant", None], [4, 4, 1], k=n)
        return [(role, rng.choice(["a", "b", "😀 é", "", None])) for role in roles]

    for conv_id in range(n_pairs):
        prefix = generate_turns(rng.choice([0, 1, 2, 5, 30]))
        for side in sides:
            turn_numbers = count(rng.choice([0, 1, -7, 1020]), rng.choice([1, 1, 1000]))
            turns = [
                (n, *turn)
                for n, turn in zip(
                    turn_numbers, prefix + generate_turns(rng.choice([0, 1, 3, 20]))
                )
            ]
            turns += rng.sample(turns, min(len(turns), rng.choice([0, 0, 2])))
            turns += [
                (rng.choice([None, 1]), *turn)
                for turn in generate_turns(rng.choice([0, 0, 0, 1]))
            ]
            side[conv_id] = turns
    return sides


def test_formats_prompts_completions_and_masks(spark):
    rows = collect_rows(
        format_preferences(
            make_turns_df(spark, CHOSEN), make_turns_df(spark, REJECTED), TEMPLATE
        )
    )
    assert (
        len(rows) == len(EXPECTED)
        and {row["conv_id"]: as_pair(row) for row in rows} == EXPECTED
    )
    assert {row["conv_id"] for row in rows if row["is_trainable"]} == {1, 2}


def test_turn_numbers_only_affect_ordering(spark):
    def make_conversations_df(answer, numberings):
        turns = [
            ("user", "Q"),
            ("assistant", "A"),
            ("user", "R"),
            ("assistant", answer),
        ]
        conversations = (
            [(n, *turn) for n, turn in zip(turn_numbers, turns)]
            for turn_numbers in numberings
        )
        return make_turns_df(spark, dict(enumerate(conversations)))

    chosen_df = make_conversations_df(
        "Good", [(1000, 2000, 3000, 4000), (0, 1, 2, 1023), (0, 1, 2, 3)]
    )
    rejected_df = make_conversations_df(
        "Bad", [(1000, 2000, 3000, 4000), (0, 1, 2, 1024), (1, 2, 3, 4)]
    )
    rows = collect_rows(format_preferences(chosen_df, rejected_df, TEMPLATE))
    prompt = "[user]Q$;[assistant]A$;[user]R$;"
    expected = prompt, "[assistant]Good$;", "[assistant]Bad$;", ["Good$"], ["Bad$"]
    assert [(as_pair(row), row["is_trainable"]) for row in rows] == [
        (expected, True)
    ] * 3


def test_random_and_very_long_pairs_match_reference(spark):
    chosen, rejected = random_pairs(300)
    chosen[300] = [(n, ("user", "assistant")[n % 2], str(n)) for n in range(30_000)]
    rejected[300] = [*chosen[300][:2001], (2001, "assistant", "no")]
    result_df = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
    )
    nonempty_ids = (i for i in chosen if chosen[i] or rejected[i])
    assert collect_rows(result_df, "conv_id") == [
        reference_pair(i, chosen[i], rejected[i]) for i in nonempty_ids
    ]


def test_per_turn_output_matches_reference_when_conversations_span_tasks(spark):
    chosen, rejected = random_pairs(60)
    chosen[60] = [(n, ("user", "assistant")[n % 2], str(n)) for n in range(1000)]
    rejected[60] = [*chosen[60][:701], (701, "assistant", "no")]
    with settings(spark, {ROWS_PER_SLICE: 400}):
        result_df = format_preference_turns(
            make_turns_df(spark, chosen), make_turns_df(spark, rejected), TEMPLATE
        )
    actual = {}
    for row in collect_rows(result_df, "position"):
        texts, loss_spans, trainable_flags = actual.setdefault(
            row["conv_id"], ([""] * 3, ([], [], []), set())
        )
        section_index = ("prompt", *SIDES).index(row["section"])
        texts[section_index] += row["text"]
        loss_spans[section_index].extend(
            row["text"][span["start"] : span["end"]] for span in row["mask"]
        )
        trainable_flags.add(row["is_trainable"])
    for i in (i for i in chosen if chosen[i] or rejected[i]):
        expected = reference_pair(i, chosen[i], rejected[i])
        *texts, chosen_spans, rejected_spans = as_pair(expected)
        assert actual.pop(i) == (
            texts,
            ([], chosen_spans, rejected_spans),
            {expected["is_trainable"]},
        )
    assert not actual


def test_single_table_input_formats_pairs_and_ignores_invalid_sides(spark):
    chosen, rejected = random_pairs(60)
    sides = {
        "chosen": chosen,
        "rejected": rejected,
        "tie": {99: CHOSEN[1]},
        None: CHOSEN,
    }
    rows = [
        (i, side, *turn)
        for side, conversations in sides.items()
        for i in conversations
        for turn in conversations[i]
    ]
    schema = "conv_id long, side string, turn int, role string, text string"
    turns_df = create_small_df(spark, rows, schema).withColumn("number", F.lit("mine"))
    result_df = format_sided_preferences(turns_df, TEMPLATE)
    nonempty_ids = (i for i in chosen if chosen[i] or rejected[i])
    assert collect_rows(result_df, "conv_id") == [
        reference_pair(i, chosen[i], rejected[i]) for i in nonempty_ids
    ]


def test_single_table_input_shuffles_shared_prompt_once(spark):
    prompt = F.concat(
        *(F.sha2(F.concat_ws(":", "id", F.lit(n)), 512) for n in range(20))
    )
    user_turns_df = spark.range(500).selectExpr(
        "id", "id AS conv_id", "0 AS turn", "'user' AS role"
    )
    side = F.explode(F.lit(list(SIDES))).alias("side")
    turns_df = materialize(user_turns_df.select("*", prompt.alias("text"), side))

    def measure_shuffle_bytes(pairs_df) -> int:
        bytes_before = get_shuffle_write_bytes(spark)
        assert len(collect_rows(pairs_df)) == 500
        return get_shuffle_write_bytes(spark) - bytes_before

    baseline_df = format_preferences(
        *(turns_df.filter(F.col("side") == name) for name in SIDES)
    )
    assert measure_shuffle_bytes(
        format_sided_preferences(turns_df)
    ) < 0.6 * measure_shuffle_bytes(baseline_df)


def test_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(
        format_preferences(make_turns_df(spark, CHOSEN), make_turns_df(spark, REJECTED))
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("layout", [format_preferences, format_preference_turns])
def test_empty_input(spark, layout):
    assert layout(make_turns_df(spark, {}), make_turns_df(spark, {})).collect() == []
