"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import concat_ranges
from rentloom.llm.batches import text_udf
from rentloom.llm.components import connected_components
from rentloom.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    select_one_row_per_key,
)
from rentloom.llm.pivots import find_close_pairs
from rentloom.llm.words import Words
from rentloom.operators.lookup import HotKeys, salted_left_join
from rentloom.sources.scratch import materialize

_SEED = 42

# Row b holds the bits of byte b, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, including duplicates.
    Shingles are word n-grams with ASCII letters lowercased. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return text_udf(partial(_compute_fingerprints, width=shingle_words), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest id in the connected component. Fingerprints are deduplicated before the search, and
    hot ones are salted across all tasks when the components are joined back to the rows.

    Null and empty texts are linked like any other, and texts are never truncated. Duplicate rows
    are preserved. A null id is linked too but never chosen over a non-null id, so ``component_id``
    is null only if all ids in the component are. Other columns are ignored. Empty input returns an
    empty result.
    """
    hashed_docs = materialize(_fingerprint_documents(docs, shingle_words))
    fingerprints = _deduplicate_fingerprints(hashed_docs)
    components = fingerprints.join(
        _find_non_root_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("root_id", "doc_id").alias("component_id"))
    hot_keys = HotKeys.of_counts(fingerprints, ["fingerprint"])
    joined = salted_left_join(
        hashed_docs.drop("checksum"), components, ["fingerprint"], hot_keys
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one full row with the smallest id from each :func:`find_near_duplicate_groups` group."""
    fingerprints = _deduplicate_fingerprints(
        _fingerprint_documents(docs, shingle_words)
    )
    roots = fingerprints.join(
        _find_non_root_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left_anti",
    )
    return select_one_row_per_key(docs, roots)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return select_key_and_text(docs).select(
        *KEY_COLUMNS, simhash("text", shingle_words).alias("fingerprint")
    )


def _deduplicate_fingerprints(hashed_docs: DataFrame) -> DataFrame:
    """Return each distinct fingerprint with its first document's key and its row count ``n``."""
    first_key = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), *KEY_COLUMNS)
    ).alias("first")
    by_fingerprint = hashed_docs.groupBy("fingerprint").agg(
        first_key, F.count("*").alias("n")
    )
    return materialize(by_fingerprint.select("first.*", "fingerprint", "n"))


def _find_non_root_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each non-root fingerprint, with its component root's document id as ``root_id``."""
    edges = find_close_pairs(
        fingerprints.select("has_no_id", "doc_id", "fingerprint"), max_distance
    )
    components = connected_components(edges)
    return components.select("node.fingerprint", F.col("root.doc_id").alias("root_id"))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    hashes = map(xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(_SEED))
    hash_bytes = (
        np.fromiter(hashes, "<u8", n_shingles.sum()).view(np.uint8).reshape(-1, 8)
    )

    # Building per-text byte histograms takes 8 passes, whereas counting bits directly would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(texts))
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())
