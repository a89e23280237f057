"""Read and write CSV and TSV files with a header row.

The dialect is standard CSV: a field may be enclosed in double quotes, inside which separators and
line breaks are literal and a quote is escaped by doubling it. Backslashes and leading or trailing
spaces are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif
from pyspark.sql.types import StructType

from grantbook.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    InputError,
    Location,
    require_columns,
)
from grantbook.sources.records import read_header, read_records

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **SUCCESS_MARKER_OPTIONS,
}
# Gzip is not splittable (one task reads each file), so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 250_000,
}


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str = "\t",
    order_column: str | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from a file, or a directory of files with identical headers.

    Other columns are ignored and empty fields become null. ``order_column`` adds a column of that
    name that sorts rows by file name and position in the file. A missing file, missing column or
    malformed quoting raises ``InputError`` eagerly, before any row is consumed.
    """
    if not Location(spark, path).data_files():
        raise InputError(f"Input {path} does not exist or holds no files")
    header = read_header(spark, path, separator)
    require_columns(path, header, columns)
    field_exprs = [
        nullif(get("fields", header.index(name)), lit("")) for name in columns
    ]
    order_exprs = {order_column: col("place")} if order_column else {}
    records = read_records(spark, path, header, separator)
    return records.select(*field_exprs, *order_exprs.values()).toDF(
        *columns, *order_exprs
    )


def write_csv(
    df: DataFrame, path: str, separator: str = ",", compress: bool = False
) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Nulls become empty fields.

    With ``compress`` the files are gzipped, which readers detect from the file extension.
    """
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if compress else {})
    df.write.mode("overwrite").options(**options, sep=separator).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or value does not match ``schema``."""
    reader = spark.read.options(**_READ_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(path)
