from __future__ import annotations

import random
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentloom.llm.jobs import read_table
from rentloom.sources.scratch import materialize
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)
from tests.llm.test_packing import split_into_pieces

RNG = random.Random(0)
PASSAGE = generate_text(RNG, 60)
QUESTION = generate_text(RNG, 30)
OWN_PART = generate_text(RNG, 200)

CLEAN = {
    doc_id: f"{generate_text(RNG, 80)}\n\n{generate_text(RNG, 80)} "
    for doc_id in range(20)
}
JUNK = {
    doc_id: generate_text(RNG, 100).replace(" ", "### ") for doc_id in range(20, 32)
}
TEXTS = CLEAN | JUNK | {40: None, 41: "", 42: "say it again and again " * 20}
TEXTS |= {50: CLEAN[0], 51: CLEAN[1].replace("a", "A").replace(" ", "  ")}
TEXTS |= {60: f"{PASSAGE} {generate_text(RNG, 200)}", 61: f"{OWN_PART}\n{PASSAGE}"}
TEXTS |= {
    70: f"{generate_text(RNG, 100)} {QUESTION}",
    80: generate_text(RNG, 20_000),
    None: generate_text(RNG, 50),
}

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()})


def write_corpus(data_dir, docs) -> str:
    rows = [{"doc_id": i, "text": text, "n_chars": len(text or "")} for i, text in docs]
    labels = {
        "doc_id": range(30),
        "quality": [int(doc_id in CLEAN) for doc_id in range(30)],
    }
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS.items(), (2, CLEAN[2])])
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    schema, expected = docs.dtypes, dict(TEXTS)
    dropped_ids_by_stage = [[*JUNK, 40, 41, 42], [50, 51], [], [70]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected |= {61: OWN_PART} if name == "substring_dedup" else {}
        assert docs.dtypes == schema
        actual = set(collect_tuples(docs, "doc_id", "text", "n_chars", "kept_text"))
        assert actual == {
            (i, text, len(text), "mine") for i, text in expected.items()
        }, name

    pieces = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "doc_id", "piece"
    )
    assert len(set(pieces)) == len(pieces) > len(expected)
    assert {doc_id for doc_id, _ in pieces} == set(expected)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, CLEAN[0]),
    (4, CLEAN[0]),
    (5, CLEAN[0]),
]
EDGE_CASE_DOCS += [(None, CLEAN[1]), (6, f"{generate_text(RNG, 300_000)} {QUESTION}")]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", EDGE_CASE_DOCS[3:]),
        (
            "simhash_near_dedup",
            [EDGE_CASE_DOCS[0], EDGE_CASE_DOCS[3], *EDGE_CASE_DOCS[6:]],
        ),
        ("substring_dedup", [*EDGE_CASE_DOCS[:5], (5, ""), *EDGE_CASE_DOCS[6:]]),
        ("benchmark_decontamination", EDGE_CASE_DOCS[:-1]),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, expected):
    data_dir = write_corpus(tmp_path, EDGE_CASE_DOCS)
    docs = read_table(spark, data_dir, "documents").withColumn("a.b", F.lit("mine"))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(docs), data_dir
    )
    assert collect_tuples(
        result, "doc_id", "text", "n_chars", "`a.b`", "row"
    ) == sort_rows(
        (doc_id, text, len(text or ""), "mine", "mine") for doc_id, text in expected
    )


def test_packing_handles_edge_cases_in_isolation(spark, tmp_path):
    data_dir = write_corpus(tmp_path, EDGE_CASE_DOCS)
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    packed_df = corpus_pipeline.pack(spark, docs, data_dir).filter(
        "sequence_id IS NOT NULL"
    )
    assert collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == split_into_pieces(EDGE_CASE_DOCS, 4096)


@pytest.mark.parametrize("texts", [[], [(1, CLEAN[1]), (2, CLEAN[1]), (3, None)]])
def test_full_run_cleans_up_intermediate_results(spark, tmp_path, monkeypatch, texts):
    paths = (str(tmp_path / "scratch" / str(index)) for index in count())
    monkeypatch.setattr("rentloom.sources.scratch._new_path", lambda *_: next(paths))
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert collect_tuples(packed_df, "doc_id", "sequence_id", "offset") == [
        (1, 0, 0)
    ] * bool(texts)
    assert len(list((tmp_path / "scratch").iterdir())) == 1
