"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.sources.tables import create_small_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "checksum key row start end length piece position rank root fingerprint n_words kept "
    "removed_spans kept_text ids item_id host path pattern verdict token address votes part"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def make_edge_case_documents(seed: int = 0) -> list[Document]:
    """Generate documents with duplicates, shared and repeated passages, and edge-case values."""
    rng = random.Random(seed)
    passages = [generate_text(rng, n) for n in (12, 13, 14, 30, 60, 60)]

    def make_mixed_text() -> str:
        parts = [
            rng.choice([*passages, generate_text(rng, rng.randint(1, 40))])
            for _ in range(4)
        ]
        return "".join(
            part + rng.choice([" ", "\n", " \t ", "\r\n", "\x0b"]) for part in parts
        )

    texts = [make_mixed_text() for _ in range(40)]
    texts += rng.choices(texts, k=8) + [
        f"{generate_text(rng, 3)} {passages[4]} x{i}" for i in range(30)
    ]
    long_text = generate_text(rng, 15_000)
    texts += [long_text, f"\n  {long_text[:40_000]} edit {long_text[40_000:]}"]
    texts += [
        None,
        "",
        " \n\t ",
        "one",
        "a" * 350,
        "ab " * 200,
        "ab " * 90,
        "\x00" * 120,
    ]
    texts += [
        "😀 日本語 x " * 40,
        "É " + "😀" * 60,
        "😁" + "😀" * 30,
        "Two WORDS",
        "two words",
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(ids)
    docs = list(zip(ids, texts))
    return [
        *docs,
        *docs[:3],
        (ids[5], generate_text(rng, 40)),
        (None, texts[0]),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df).repartition(partitions)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted deterministically by their values."""
    return sort_rows(zip(*df.select(*columns).toArrow().to_pydict().values()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
