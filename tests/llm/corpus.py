"""Helpers for building and checking small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from grantbook.crosscheck import duckdb_sql
from tests.support import frame

_FUNCTION_WORDS = "the of and to a in is that it for was with".split()
_SYLLABLES = "ba de ki lo mu na per ris sto tu ven wa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "word",
    "nul \x00 and no-break space, line separator, \x1c\x85 too",
    "ÄÖÜ ß İ ǅ 漢字 😀 é \U00020bb7",
    "x" * 3000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with about one third English function words."""
    rng = random.Random(seed)
    words = []
    for position in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else pseudoword
        word = word.capitalize() if position % 11 == 0 else word
        words.append(word + "." * (position % 11 == 10 or position == n_words - 1))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows in three partitions."""
    return frame(spark, rows, "doc_id long, text string").repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns."""
    values = {row.doc_id: tuple(row[name] for name in columns) for row in df.collect()}
    return {
        key: value[0] if len(columns) == 1 else value for key, value in values.items()
    }


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_sql(query_name: str, df: DataFrame) -> list[tuple]:
    """Run a reference query in DuckDB with ``df`` registered as ``documents``."""
    with duckdb.connect() as connection:
        connection.register("documents", df.toArrow())
        return connection.execute(duckdb_sql(query_name)).fetchall()
