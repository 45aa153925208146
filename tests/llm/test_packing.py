from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentloom.llm import jobs
from rentloom.llm.packing import build_sequences, pack_pieces, plan_packing
from rentloom.llm.tokenization import ID_TYPE, tokenize_in_pieces, tokenizer_file
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import create_small_df
from tests.helpers import read_rows, get_shuffle_write_bytes
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_tuples,
)

VOCABULARY = "word_bpe_49k.json"


def split_into_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return sort_rows(pieces)


def get_sequence_lengths(placements, capacity: int) -> list[int]:
    """Return sorted sequence lengths, asserting (sequence, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return sorted(sequence_lengths.values())


def reference_sequence_lengths(piece_lengths, capacity: int) -> list[int]:
    large_lengths = sorted(n for n in piece_lengths if 3 * n > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if sequence_lengths[-1] + n <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted((n for n in piece_lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (n for n in sequence_lengths if n + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_plan_matches_reference(histogram):
    placements, counts = [], Counter()
    for (
        length,
        first_rank,
        n_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(histogram, 30):
        assert first_rank == counts[length]
        counts[length] += n_pieces
        slots = (divmod(i, per_sequence) for i in range(n_pieces))
        placements += [
            (first_sequence + sequence_delta, offset + i * length, length)
            for sequence_delta, i in slots
        ]
    assert counts == Counter(histogram)
    assert get_sequence_lengths(placements, 30) == reference_sequence_lengths(
        list(counts.elements()), 30
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**12) for length in range(1, 4097)}
    assert len(plan_packing(histogram, 4096)) < 10 * 4096


def test_packing_round_trips_edge_case_documents(spark):
    rng = random.Random(1)
    alphabet = [*"aZÉßİΣ'.,1 \n\x1c\x85\xa0\u0301\u3000\x00😀", "'s", "<|endoftext|>"]
    rows = make_edge_case_documents() + [
        (1000 + i, "".join(rng.choices(alphabet, k=60))) for i in range(200)
    ]
    pieces_df = tokenize_in_pieces(
        documents(spark, rows), tokenizer_file(VOCABULARY), 1, 256
    )
    packed_df = pack_pieces(pieces_df, 256)
    actual = collect_tuples(packed_df, *packed_df.columns)
    assert sort_rows(row[:5] for row in actual) == split_into_pieces(rows, 256)

    placements = [
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in actual
    ]
    assert get_sequence_lengths(placements, 256) == reference_sequence_lengths(
        [placement[2] for placement in placements], 256
    )
    sequences = dict(collect_tuples(build_sequences(packed_df), "sequence_id", "ids"))
    for *_, ids, sequence_id, offset in actual:
        assert sequences[sequence_id].startswith(ids, offset * ID_TYPE.itemsize)


def test_packing_handles_skewed_and_invalid_lengths(spark):
    lengths = [3] * 10_000 + [7] * 50 + [None, 0, 11]
    rows = [(i, 0, length, "mine", "mine") for i, length in enumerate(lengths)]
    schema = "doc_id long, piece int, length int, offset string, salt string"
    pieces_df = create_small_df(spark, rows, schema)
    packed_rows = collect_tuples(
        pack_pieces(pieces_df, 10), "sequence_id", "offset", "length", "salt"
    )
    assert [row[2:] for row in packed_rows if row[0] is None] == [
        (n, "mine") for n in (0, 11, None)
    ]
    sequence_lengths = get_sequence_lengths(
        (row[:3] for row in packed_rows if row[0] is not None), 10
    )
    assert Counter(sequence_lengths) == {10: 50, 9: 3316, 6: 1}


def test_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_in_pieces(
            documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 1, 8
        )


def test_empty_input(spark):
    packed_df = pack_pieces(jobs.document_pieces(documents(spark, [])), 8)
    assert packed_df.collect() == build_sequences(packed_df).collect() == []


def test_packing_does_not_shuffle_token_ids_or_depend_on_partitioning(spark):
    rng = random.Random(0)
    rows = [(i, 0, rng.randint(1, 9), rng.randbytes(1000)) for i in range(20_000)]
    pieces_df = create_small_df(
        spark, rows, "doc_id long, piece int, length long, ids binary"
    )
    layouts = []
    for materialized_df in (
        materialize(pieces_df.coalesce(1)),
        materialize(pieces_df.repartition(5)),
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        layouts.append(
            collect_tuples(
                pack_pieces(materialized_df, 10),
                "doc_id",
                "ids",
                "sequence_id",
                "offset",
            )
        )
        assert get_shuffle_write_bytes(spark) - bytes_before < 200 * len(rows)
    assert layouts[0] == layouts[1]


def test_packing_layout_job_uses_near_minimal_sequence_count(spark, market_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(market_dir, "documents")]
    layout_df = jobs.packing_layout(spark, market_dir)
    actual = collect_tuples(layout_df, *layout_df.columns)
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in split_into_pieces(rows, 4096)
    ]
    assert [row[:5] for row in actual] == expected
    sequence_lengths = get_sequence_lengths(
        ((sequence_id, offset, n) for *_, n, _, sequence_id, offset in actual), 4096
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2
