"""Schema conventions and key helpers shared by all document operators.

A documents table has an integer ``doc_id`` and a string ``text``. Other columns pass through unless
an operator outputs a column with the same name. Null text is treated as empty.

Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
Rows with the same key are treated as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from grantbook.operators.joins import skew_join

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("id", "variant")

# Sentinels for null ids. Each operator uses the one that gives those rows the lowest priority.
MIN_ID_SENTINEL = -(2**63)
MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def key_columns(null_id: int = MAX_ID_SENTINEL) -> list[Column]:
    """Return the two non-null :data:`DOCUMENT_KEY` columns, which also define the sort order."""
    return [
        coalesce(col("doc_id").cast("long"), lit(null_id)).alias("id"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def keyed_texts(documents: DataFrame, null_id: int = MAX_ID_SENTINEL) -> DataFrame:
    """Select the document key and ``text`` of each row."""
    return documents.select(*key_columns(null_id), text_or_empty().alias("text"))


def keyed_rows(documents: DataFrame, null_id: int = MAX_ID_SENTINEL) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*key_columns(null_id), struct("*").alias("row"))


def left_join_on_key(
    documents: DataFrame, annotations_df: DataFrame, null_id: int = MAX_ID_SENTINEL
) -> DataFrame:
    """Left join ``annotations_df``, which must be unique by document key. Unmatched rows get nulls."""
    new_columns = [name for name in annotations_df.columns if name not in DOCUMENT_KEY]
    keyed_documents = keyed_rows(documents.drop(*new_columns), null_id)
    return skew_join(keyed_documents, annotations_df, DOCUMENT_KEY, "left").select(
        "row.*", *new_columns
    )
