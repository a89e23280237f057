"""Clean, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See the operators in :mod:`grantbook.llm`
for how nulls, empty texts and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from grantbook.llm import bpe
from grantbook.llm.decontamination import drop_contaminated
from grantbook.llm.documents import text_or_empty
from grantbook.llm.line_dedup import with_deduplicated_text
from grantbook.llm.quality_rules import drop_low_quality
from grantbook.llm.queries import read_table, standard_vocabulary
from grantbook.llm.simhash import drop_near_duplicates
from grantbook.session import build_session
from grantbook.sources.scratch import IterationCheckpoint, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, keeping all documents and updating ``n_chars``."""
    deduplicated = with_deduplicated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its ``token_ids`` and token count.

    ``round_trip_ok`` indicates whether decoding the ids reproduces the original bytes.
    """
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("long"),
        "round_trip_ok": col("decoded").eqNullSafe(text_or_empty().cast("binary")),
    }
    rows = docs.drop(*token_columns).select(
        struct("*").dropFields("text").alias("row"), "text"
    )
    encoded = bpe.encode_and_decode(rows, standard_vocabulary(), packed=False)
    return encoded.withColumns(token_columns).select("row.*", *token_columns)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with IterationCheckpoint() as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint.write(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "tokens")


def main() -> None:
    """Clean and tokenise a corpus, and store the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
