"""Queries that run each corpus operator on Parquet tables and return a compact per-row report.

The data directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``. Full texts and
token lists are reported as SHA-256 digests, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from grantbook.llm import bpe
from grantbook.llm.decontamination import flag_contamination
from grantbook.llm.html_extraction import extract_main_text
from grantbook.llm.line_dedup import drop_common_lines
from grantbook.llm.quality_classifier import fit_line_quality_model
from grantbook.llm.quality_rules import apply_quality_rules
from grantbook.llm.simhash import near_duplicate_groups
from grantbook.llm.suffix_arrays import remove_repeated_bytes
from grantbook.llm.suffix_trees import remove_repeated_words

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return bpe.Vocabulary.from_rank_file(os.path.join(vocabulary_dir, RANK_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    documents = read_table(spark, data_dir, "documents")
    flagged = flag_contamination(documents, read_table(spark, data_dir, "benchmark"))
    detail_columns = ("item_id", "matched_tokens", "coverage", "reparameterised")
    return flagged.select("doc_id", "contaminated", "n_items", *detail_columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with 20% of the labels held out."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scored = fit_line_quality_model(documents, labels.where(~held_out)).score(documents)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
        size("line_scores").cast("long").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("long")
        .alias("n_bad_lines"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(documents, standard_vocabulary()).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        _sha256_column("token_ids", "ids_sha256"),
        _sha256_column("decoded", "decoded_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences seen earlier in the corpus."""
    deduped = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256_column("kept_text", "kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256_column("kept_bytes", "kept_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long lines that occur in five or more documents."""
    deduped = drop_common_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256_column("kept_text", "kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _sha256_column(column: str, alias: str) -> Column:
    return sha2(col(column), 256).alias(alias)
