"""Read raw tables from a directory of TSV downloads or their Parquet copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.schemas import RAW_SCHEMAS
from grantbook.sources.delimited import read_columns
from grantbook.sources.files import InputError, Location, require_columns

# File names used by the patent office's bulk downloads.
TSV_FILE_NAMES = {
    "raw_patents": "g_patent.tsv",
    "raw_abstracts": "g_patent_abstract.tsv",
    "raw_applications": "g_application.tsv",
    "raw_inventors": "g_inventor_disambiguated.tsv",
    "raw_assignees": "g_assignee_disambiguated.tsv",
    "raw_locations": "g_location_disambiguated.tsv",
    "raw_cpc": "g_cpc_current.tsv",
}

# Sort key for source file order. Parquet copies store it; for TSV files the reader generates it.
ORDER_COLUMN = "line_no"


class RawFolder:
    """Reads each raw table from ``<table>.parquet``, falling back to its TSV download."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def locate(self, table: str) -> str | None:
        """Return the table's path, or ``None`` if it does not exist."""
        paths = (f"{self.path}/{name}" for name in _file_names(table))
        return next(
            (path for path in paths if Location(self.spark, path).exists()), None
        )

    def read(
        self, table: str, columns: Sequence[str] | None = None, verify: bool = False
    ) -> DataFrame:
        """Read a table's ``columns`` (default: all in its schema) without cleaning the values.

        A TSV header is always validated. Unless ``verify`` is set, a Parquet copy is assumed to
        match the declared schema, which saves a Spark job.
        """
        columns = list(columns or RAW_SCHEMAS[table].names)
        path = self.locate(table)
        if path is None:
            expected = " or ".join(reversed(_file_names(table)))
            raise InputError(f"Input {expected} does not exist in {self.path}")
        if path.endswith(".parquet"):
            if verify:
                require_columns(path, self.spark.read.parquet(path).columns, columns)
            return (
                self.spark.read.schema(RAW_SCHEMAS[table]).parquet(path).select(columns)
            )
        tsv_cols = [name for name in columns if name != ORDER_COLUMN]
        return read_columns(
            self.spark, path, tsv_cols, order_column=ORDER_COLUMN
        ).select(columns)


def _file_names(table: str) -> list[str]:
    return [name for name in (f"{table}.parquet", TSV_FILE_NAMES.get(table)) if name]
