"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.decontamination import find_contamination
from rentloom.llm.documents import total_span_length, text_or_empty
from rentloom.llm.expressions import integer_divide
from rentloom.llm.infilling import Sentinels, fill_in_middle
from rentloom.llm.language import identify_languages
from rentloom.llm.neighbours import GraphIndex
from rentloom.llm.packing import pack_pieces
from rentloom.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from rentloom.llm.quality import evaluate_quality, learn_quality_rules
from rentloom.llm.simhash import find_near_duplicate_groups
from rentloom.llm.substring_dedup import remove_repeated_passages
from rentloom.llm.suffix_dedup import remove_repeated_bytes
from rentloom.llm.tokenization import tokenize_in_pieces, tokenizer_file
from rentloom.llm.trigrams import TrigramModel
from rentloom.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from rentloom.llm.word_pieces import COUNT_COLUMNS, PieceAutomaton, count_word_pieces
from rentloom.operators.sizing import ensure_parallelism
from rentloom.sources.tables import create_small_df

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Reviewed site rules, keyed by host and path prefix. They also apply to subdomains.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Patterns for gambling, adult and advertising pages, applied to URLs that match no site rule.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^free-bets^",
    "^porn^",
    "^xxx^",
    "||ads.",
    "/click^*affiliate^",
    ".exe|",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing at least half of a benchmark item, with the item and its tiles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and summarize each document."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and evaluate every document against them."""
    docs = _read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_columns = ("base_failed", "kept", "rejected_by")
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, *verdict_columns
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence and add a checksum to each."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_in_pieces(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    pieces = document_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in earlier documents and summarize each document."""
    return remove_repeated_passages(_read_documents(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        total_span_length("removed_spans").alias("n_removed"),
        _sha256_of_words("kept_text").alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trigram model on the documents and identify the language of every web page."""
    model = TrigramModel.fit(_read_documents(spark, data_dir))
    return identify_languages(
        _read_pages(spark, data_dir).select("page_id", "url", "html"), model
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    automaton = PieceAutomaton.from_sentencepiece(vocabulary)
    return count_word_pieces(_read_documents(spark, data_dir), automaton).select(
        "doc_id", *COUNT_COLUMNS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching site ``rule``, falling back to patterns."""
    rules = [(f"||{site}", verdict, 1) for site, verdict in SITE_RULES.items()]
    rules += [(pattern, BLOCK, 0) for pattern in BLOCKED_PATTERNS]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    site = F.substr("pattern", F.lit(3))
    return apply_url_rules(pages, create_small_df(spark, rules, RULE_SCHEMA)).select(
        "page_id",
        "host",
        "path",
        F.when(site.isin(*SITE_RULES), site).alias("rule"),
        "verdict",
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run and result checksums."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        )

    exponent = integer_divide(
        1000 * F.col("strongest.length"), F.col("strongest.period")
    )
    return (
        collapse_periodic_runs(docs, min_words=6, min_repeats=4)
        .withColumn("strongest", most_repeated_run("runs"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            exponent.alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            _sha256_of_words("kept_text").alias("collapsed_sha256"),
        )
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text checksums."""
    restored = Sentinels().restore(F.col("output"), F.col("form"))
    return fill_in_middle(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def _sha256_of_words(column: str) -> Column:
    """Return the SHA-256 of a text's words, joined by single spaces."""
    normalized = F.regexp_replace(text_or_empty(column), r"\s(?:\s+|(?<! ))", " ")
    return F.sha2(F.trim(normalized), 256)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
