"""Format chosen and rejected conversations as one prompt with two masked completions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.expressions import bind_once
from rentloom.operators.lookup import Lookup
from rentloom.operators.ordered import with_row_number
from rentloom.sources.scratch import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering turns. The loss covers the trained role's text and end markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_mark: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self._written), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the zero-based character spans of the :meth:`render` output to train on."""

        def build_span(turn: Column, turn_start: Column) -> Column:
            start = (
                turn_start
                + F.length(turn.role)
                + len(self.before_role + self.after_role)
            )
            end = start + F.length(turn.text) + len(self.end_mark)
            is_trained = turn.role == self.trained_role
            return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

        lengths = F.transform(turns, lambda turn: F.length(self._written(turn)))
        return F.array_compact(
            F.zip_with(turns, bind_once(lengths, _exclusive_prefix_sums), build_span)
        )

    def _written(self, turn: Column) -> Column:
        header = F.lit(self.before_role), turn.role, F.lit(self.after_role)
        return F.concat(*header, turn.text, F.lit(self.end_mark + self.after_turn))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per ``conv_id``, with the two sides' common leading turns as the ``prompt``.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers only order a side;
    the sides are compared position by position on role and text. Each side's remaining turns become
    ``chosen`` and ``rejected``, with their loss spans in ``chosen_mask`` and ``rejected_mask``.
    ``is_trainable`` is true if both masks are non-empty. Like a document, a pair must fit in one
    row; :func:`format_preference_turns` has no such limit.

    Rows are deduplicated before the shuffle. Ties on turn number are broken by role and text. A
    null turn number sorts first, a null role becomes 'unknown' and a null text becomes empty. Texts
    are neither truncated nor escaped. Rows with a null ``conv_id`` belong to no pair and are
    dropped. A side that is missing, or is a prefix of the other, gets an empty completion. Other
    columns are ignored. Empty inputs return an empty result.
    """
    return format_sided_preferences(_union_sides(chosen, rejected), template)


def format_sided_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like :func:`format_preferences`, for one DataFrame whose ``side`` is 'chosen' or 'rejected'.

    When both sides of a pair are co-located, they are shuffled as one record, in which their shared
    turns compress to a single copy. Rows with a null or unrecognized side are dropped.
    """

    def collect_turns(side: str) -> Column:
        side_turn = F.when(F.col("side") == side, F.struct("number", "role", "text"))
        sorted_turns = F.sort_array(F.collect_set(side_turn))
        return F.transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
            side
        )

    matches = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    n_common = F.array_position(F.array_append(matches, False), False) - 1
    pairs = _normalize_turns(turns).groupBy("conv_id").agg(*map(collect_turns, SIDES))
    n_prompt = F.col("n_prompt_turns")
    completions = {side: F.slice(side, n_prompt + 1, F.size(side)) for side in SIDES}
    return (
        pairs.withColumn("n_prompt_turns", n_common.cast("int"))
        .select(
            "conv_id",
            n_prompt,
            template.render(F.slice("chosen", 1, n_prompt)).alias("prompt"),
            *(template.render(completions[side]).alias(side) for side in SIDES),
            *(
                template.loss_spans(completions[side]).alias(f"{side}_mask")
                for side in SIDES
            ),
        )
        .withColumn(
            "is_trainable", F.least(F.size("chosen_mask"), F.size("rejected_mask")) > 0
        )
    )


def format_preference_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like :func:`format_preferences`, but with one row per turn, for conversations of any length.

    Each row has its ``section`` ('prompt', 'chosen' or 'rejected'), its one-based ``position``, its
    rendered ``text``, the ``mask`` within that text, and its pair's ``is_trainable``. No task ever
    holds a whole conversation, even one that accounts for a third of all turns.
    """
    turns = _normalize_turns(_union_sides(chosen, rejected)).distinct()
    numbered = with_row_number(
        turns, ["number", "role", "text"], ["conv_id", "side"], "position"
    )
    numbered = materialize(numbered)
    position = F.col("position")

    digest = F.sha2(F.to_json(F.struct("role", "text")), 256)
    is_trained = F.col("role") == template.trained_role
    by_position = numbered.groupBy("conv_id", "position").agg(
        ((F.count("*") == len(SIDES)) & (F.min(digest) == F.max(digest))).alias(
            "agrees"
        ),
        *(
            F.bool_or(is_trained & (F.col("side") == side)).alias(side)
            for side in SIDES
        ),
    )
    completion_start = F.coalesce(
        F.min(F.when(~F.col("agrees"), position)), F.max(position) + 1
    )
    last_trained = (F.max(F.when(F.col(side), position).otherwise(0)) for side in SIDES)
    pairs = by_position.groupBy("conv_id").agg(
        completion_start.alias("fork"),
        (F.least(*last_trained) >= completion_start).alias("is_trainable"),
    )

    in_prompt = position < F.col("fork")
    turn = F.array(F.struct("role", "text"))
    return (
        Lookup.of(pairs, ["conv_id"])
        .attach(numbered)
        .filter(~in_prompt | (F.col("side") == SIDES[0]))
        .select(
            "conv_id",
            F.when(in_prompt, "prompt").otherwise(F.col("side")).alias("section"),
            "position",
            template.render(turn).alias("text"),
            template.loss_spans(F.filter(turn, lambda _: ~in_prompt)).alias("mask"),
            "is_trainable",
        )
    )


def _union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    chosen_turns, rejected_turns = (
        df.select("conv_id", F.lit(side).alias("side"), "turn", "role", "text")
        for side, df in zip(SIDES, (chosen, rejected))
    )
    return chosen_turns.unionByName(rejected_turns)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter(F.isnotnull("conv_id") & F.col("side").isin(*SIDES)).select(
        "conv_id",
        "side",
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _exclusive_prefix_sums(lengths: Column) -> Column:
    """Return, for each element, the sum of the preceding elements.

    Each append copies the array, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def exclusive_scan(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + value)

        return F.slice(
            F.aggregate(values, F.array(initial), append_sum), 1, F.size(values)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        return F.flatten(
            F.zip_with(blocks, exclusive_scan(totals, F.lit(0)), exclusive_scan)
        )

    block_size = F.sqrt(F.size(lengths)).cast("int") + 1
    starts = F.sequence(F.lit(1), F.size(lengths) + 1, block_size)
    return bind_once(
        F.transform(starts, lambda start: F.slice(lengths, start, block_size)),
        scan_blocks,
    )
