"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentloom.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from rentloom.llm.batches import Batches, map_batches, slice_batches
from rentloom.llm.word_memo import make_worker_cache
from rentloom.llm.words import Words

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Element type of the binary ``ids`` column.
ID_TYPE = np.dtype("<u4")

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
_PROBE_TEXT = (
    f"Two  words,\nit's\ta 12 test. {_LATIN_LETTERS}; a{'b'.join(string.punctuation)} "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_in_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_length`` ids.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` within the document, ``length`` and
    ``ids``, which can be read with ``numpy.frombuffer(ids, ID_TYPE)``. The tokenizer is a
    ``tokenizers`` JSON file that only needs to exist on the driver. Each distinct word is encoded
    once, so tokenizers whose ids depend on the whitespace between words are rejected.

    A null or empty text produces one piece containing only ``eos_id``. Texts are never truncated.
    Every row is tokenized regardless of its id, including duplicates. Other columns are ignored.
    Empty input produces an empty result.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    punctuation = _WordEncoder(definition).separable_marks()
    get_cache = make_worker_cache(
        docs.sparkSession, _WordEncoder, definition=definition
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids, bounds = get_cache().apply(
                _split_at_punctuation(batch["text"], punctuation)
            )
            ids = np.insert(ids, bounds[1:], eos_id)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_length)
            rows = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.minimum(n_tokens[rows] - piece * max_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_length,
                    "length": length,
                    "ids": binary_array(ids, lengths_to_offsets(length)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(texts, tokenize_batches, PIECE_SCHEMA)


class _WordEncoder:
    """Encodes a single word as token ids.

    Normalization and pre-tokenization dominate tokenizer runtime. A word of Latin letters needs no
    splitting and can be normalized per character, so it is passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }

    def __call__(self, word: bytes) -> list[int]:
        text = word.decode()
        if _LATIN_WORD.fullmatch(text):
            return [token.id for token in self._merge(text.translate(self._spelling))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def separable_marks(self) -> bytes:
        """Return the punctuation that can be encoded separately from a preceding letter."""
        reserved = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = "".join(
            char for char in string.punctuation if char not in reserved
        ).encode()
        words = _split_at_punctuation(pa.array([_PROBE_TEXT]), punctuation).spellings(
            slice(None)
        )
        if [token for word in words for token in self(word)] != self(
            _PROBE_TEXT.encode()
        ):
            raise ValueError(
                "the tokenizer must split words at white space and punctuation alone"
            )
        return punctuation

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            if pre_tokenizer
            else normalized
        )


def _split_at_punctuation(texts: pa.Array, punctuation: bytes) -> Words:
    """Split words where punctuation follows a letter, leaving far fewer distinct words."""
    words = Words.of(texts)
    is_punct = words.data.tobytes().translate(
        bytes(byte in punctuation for byte in range(256))
    )
    splits = np.flatnonzero(np.frombuffer(is_punct, bool))
    splits = splits[_IS_LETTER[words.data[splits - 1]]]
    word_idx = words.starts.searchsorted(splits) - 1
    starts = np.insert(words.starts, word_idx + 1, splits)
    ends = np.insert(words.ends, word_idx, splits)
    return Words(
        words.data, starts, ends, words.bounds + word_idx.searchsorted(words.bounds)
    )
