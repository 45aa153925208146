"""Move a random middle span of each text to its end, for fill-in-the-middle (FIM) training.

The two formats follow Bavarian et al. (2022): 'psm' is prefix, suffix, middle, and 'spm' puts the
suffix first. An unchanged text has the form 'plain'.
"""

from __future__ import annotations

import string
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.batches import text_udf
from rentloom.llm.block_index import CODE_POINTS, UNITS, BlockIndex
from rentloom.llm.documents import text_or_empty
from rentloom.llm.words import text_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"

# For each kind of unit, the characters whose consecutive runs are never split.
UNIT_KINDS = {"word": string.ascii_letters.encode(), "code_point": b""}

_OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens inserted before the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(token in other for token, other in permutations(tokens, 2))
        suffixes = [token[i:] for token in tokens for i in range(1, len(token))]
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(
                "sentinels that can overlap could not be found again in the output"
            )

    def occur_in(self, text: Column) -> Column:
        return F.greatest(*(text.contains(token) for token in astuple(self)))

    def arrange(
        self, form: Column, prefix: Column, middle: Column, suffix: Column
    ) -> Column:
        """Concatenate sentinels and parts in 'psm' or 'spm' order. Return null for other forms."""
        prefix_segment = (F.lit(self.prefix), prefix)
        suffix_segment = (F.lit(self.suffix), suffix)
        middle_segment = F.lit(self.middle), middle
        case_expr = F.when(
            form == PSM, F.concat(*prefix_segment, *suffix_segment, *middle_segment)
        )
        return case_expr.when(
            form == SPM, F.concat(*suffix_segment, *prefix_segment, *middle_segment)
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the exact original text from ``output``."""

        def extract_between(start_token: str, end_token: str) -> Column:
            return F.substring_index(
                F.substring_index(output, end_token, 1), start_token, -1
            )

        def reassemble(after_prefix: str, after_suffix: str) -> Column:
            prefix = extract_between(self.prefix, after_prefix)
            suffix = extract_between(self.suffix, after_suffix)
            return F.concat(prefix, F.substring_index(output, self.middle, -1), suffix)

        return (
            F.when(form == PSM, reassemble(self.suffix, self.middle))
            .when(form == SPM, reassemble(self.middle, self.prefix))
            .otherwise(output)
        )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using the 'spm' format for ``spm_percent`` of those.

    The two split points fall on unit boundaries. With ``unit='word'``, a unit is a run of ASCII
    letters or any other single code point; with 'code_point', a split may fall anywhere. All random
    choices derive from the SHA-256 of ``<seed>:<doc_id>``, so they are deterministic across retries
    and repartitioning, and a new seed gives a new epoch. Every row is returned with these columns,
    which replace existing columns of the same name:

    - ``n_units`` of the text, and its ``form``;
    - ``prefix_chars`` and ``middle_chars``, in code points, or null for 'plain';
    - ``output``, from which :meth:`Sentinels.restore` recovers the text.

    Null text is treated as empty. Texts that are empty, contain a sentinel or have a null ID stay
    plain. Equal split points give an empty middle. Texts are never truncated, and duplicate rows
    get the same result. No shuffle is needed. Empty input gives an empty result.
    """
    if unit not in UNIT_KINDS or not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(
            f"unit must be one of {list(UNIT_KINDS)}, and percentages from 0 to 100"
        )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    hashed_docs = docs.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"), digest.alias("digest")
    )
    draws = [
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    ]

    text = text_or_empty("row.text")
    find_splits = partial(_find_split_points, joining=UNIT_KINDS[unit])
    split_udf = text_udf(
        find_splits, "n_units long, prefix_chars long, middle_chars long"
    )
    use_fim = (draws[2] % 100 < percent) & (text != "") & ~sentinels.occur_in(text)
    fim_form = F.when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    with_splits = hashed_docs.select(
        "row",
        split_udf(text, *map(F.zeroifnull, draws[:2])).alias("cuts"),
        F.when(use_fim, fim_form).otherwise(PLAIN).alias("form"),
    )

    form, n_prefix, n_middle = map(
        F.col, ("form", "cuts.prefix_chars", "cuts.middle_chars")
    )
    middle = F.substr(text, n_prefix + 1, n_middle)
    suffix = F.substr(text, n_prefix + n_middle + 1)
    output = F.coalesce(
        sentinels.arrange(form, F.left(text, n_prefix), middle, suffix), text
    )
    lengths = (F.when(form != PLAIN, length) for length in (n_prefix, n_middle))
    new_columns = F.col("cuts.n_units"), form, *lengths, output
    return with_splits.select(
        "row.*",
        *(column.alias(name) for column, name in zip(new_columns, _OUTPUT_COLUMNS)),
    )


def _find_split_points(texts: pa.Array, *draws: pa.Array, joining: bytes) -> pa.Array:
    """Return each text's unit count and its prefix and middle lengths in code points.

    Texts are concatenated for indexing. A split at the end of one lands on the newline after it.
    """
    data, offsets = text_bytes(texts)
    index = BlockIndex(data, joining)
    text_starts = index.counts_before(offsets)
    n_boundaries = np.diff(text_starts[:, UNITS])
    ranks = np.sort([draw.to_numpy() % n_boundaries for draw in draws], axis=0)
    middle_start, middle_end = (
        index.code_points_before(text_starts[:-1, UNITS] + rank) for rank in ranks
    )
    return pa.StructArray.from_arrays(
        [
            n_boundaries - 1,
            middle_start - text_starts[:-1, CODE_POINTS],
            middle_end - middle_start,
        ],
        ["n_units", "prefix_chars", "middle_chars"],
    )
