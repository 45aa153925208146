"""Five-stage pipeline from raw documents to packed training sequences, staged through Parquet.

Each stage takes the session, the previous stage's output, and the data directory containing the
quality labels and the benchmark. Every stage processes texts without truncation and returns an
empty result for empty input. All but the last pass extra columns through, regardless of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.decontamination import drop_contaminated
from rentloom.llm.jobs import SEQUENCE_TOKENS, document_pieces, read_table
from rentloom.llm.packing import pack_pieces
from rentloom.llm.quality import drop_low_quality, learn_quality_rules
from rentloom.llm.simhash import drop_near_duplicates
from rentloom.llm.substring_dedup import remove_repeated_passages
from rentloom.operators.sizing import ensure_parallelism
from rentloom.sources.scratch import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels.

    Null and empty texts are dropped. Only the text is evaluated, so duplicates get the same result.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents and recompute ``n_chars`` for modified texts.

    No rows are dropped, even if all their words are removed. Null and empty texts and rows with a
    null id are unchanged. Rows with the same id are not deduplicated against each other.
    """
    wrapped_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("kept_text")
    }
    if "n_chars" in columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.size("removed_spans") > 0
        columns["n_chars"] = F.when(is_modified, n_chars).otherwise(columns["n_chars"])
    deduplicated_df = remove_repeated_passages(wrapped_df, window=13)
    return deduplicated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Only the text is evaluated, so duplicates get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields one piece containing only the end token id. All rows are packed,
    including duplicates.
    """
    packed_df = pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the cluster's shared directory.

    Once a result is written, the stage's scratch tables and the previous result are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace()
    for _, stage in STAGES:
        with previous_scratch:
            result_df = stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        with ScratchSpace() as output_scratch:
            docs = materialize(result_df, free_shuffles=True)
        previous_scratch.release()
        previous_scratch = output_scratch
    return docs
