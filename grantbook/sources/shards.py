"""Parse patent shards delivered as a table, where each row holds an entire TSV file.

Each shard has its own header, so columns are resolved by name per file. A malformed shard is
rejected in full without affecting the others.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
    when,
)

from grantbook.functions.missing import MISSING_VALUE_MARKERS, nullify_missing_values
from grantbook.functions.quoting import field_pattern, split_fields
from grantbook.operators.observe import CountedRows
from grantbook.sources.parquet import store_parquet

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("patent_id", "patent_type", "patent_date", "patent_title")

_FIELD = field_pattern("\t")
_RECORD = rf"({_FIELD}(?:\t{_FIELD})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"\ufeff?+"


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add the ``header``, ``status`` and ``missing_columns`` columns for each file.

    The status is the first match among ``bad_quoting``, ``empty``, ``missing_column``
    and ``ok``.
    """
    has_valid_quoting = col("file_text").rlike(
        rf"\A{_BYTE_ORDER_MARK}(?:{_RECORD})*+\z"
    )
    first_record = regexp_extract(
        "file_text", rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+{_RECORD}", 1
    )
    missing_columns = array_except(lit(sorted(REQUIRED_COLUMNS)), "header")
    status = (
        when(~has_valid_quoting, "bad_quoting")
        .when(col("first_record") == "", "empty")
        .when(size(missing_columns) > 0, "missing_column")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("first_record", first_record)
        .withColumn("header", split_fields(col("first_record"), "\t"))
        .withColumn("status", status)
        .withColumn(
            "missing_columns",
            when(col("status") == "missing_column", array_join(missing_columns, ",")),
        )
        .drop("first_record")
    )


def _data_records() -> Column:
    """Return an inspected file's raw records, excluding the header, or null if it is rejected."""
    lines = regexp_extract_all(
        "file_text", lit(rf"\G(?:\A{_BYTE_ORDER_MARK})?+{_RECORD}"), 1
    )
    data_lines = F.filter(array_remove(lines, ""), lambda _, index: index > 0)
    return when(col("status") == "ok", data_lines)


def scan_files(
    files_df: DataFrame, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Parse valid files into one row per data record, numbered from 1 within each file.

    Missing trailing fields and missing-value ``markers`` become null. Extra fields are ignored.
    """
    ordinals = struct(
        *[array_position("header", name).alias(name) for name in REQUIRED_COLUMNS]
    )
    records_df = (
        inspect_files(files_df)
        .withColumn("places", ordinals)
        .select(
            "file_id", "places", posexplode(_data_records()).alias("index", "record")
        )
        .withColumn("fields", split_fields(col("record"), "\t"))
    )
    value_columns = [
        try_element_at("fields", col("places")[name].cast("int")).alias(name)
        for name in REQUIRED_COLUMNS
    ]
    record_no = (col("index").cast("long") + 1).alias("record_no")
    return nullify_missing_values(
        records_df.select("file_id", record_no, *value_columns), markers
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, with total and ragged record counts for valid files.

    A record is ragged if its field count differs from the header's.
    """
    ragged = F.filter(
        "records", lambda text: size(split_fields(text, "\t")) != size("header")
    )
    return (
        inspect_files(files_df)
        .withColumn("records", _data_records())
        .select(
            "file_id",
            "status",
            "missing_columns",
            array_size("records").cast("long").alias("record_count"),
            array_size(ragged).cast("long").alias("ragged_count"),
        )
    )


def refused_files(files_df: DataFrame) -> DataFrame:
    """Return rejected files with their original text, ``status`` and ``missing_columns``."""
    return inspect_files(files_df).where("status != 'ok'").drop("header")


def quarantine_refused_files(files_df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with the rejected files and log their count."""
    rejected = CountedRows(refused_files(files_df))
    store_parquet(rejected.rows, path)
    if rejected.count():
        log.warning(
            "%d delivered files were refused; they are kept in %s",
            rejected.count(),
            path,
        )
