"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantbook.crosscheck import duckdb_sql
from grantbook.schemas import RAW_SCHEMAS
from grantbook.sources.raw import ORDER_COLUMN, TSV_FILE_NAMES

RawRows = Sequence[Sequence | Mapping]


def build_raw_table(name: str, rows: RawRows) -> pa.Table:
    """Build a raw Arrow table from tuples in column order or dicts with a subset of the columns."""
    schema = RAW_SCHEMAS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_raw(data_dir: Path, **tables: RawRows) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            build_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_raw_tsv(data_dir: Path, **tables: RawRows) -> str:
    """Write raw tables as TSV source files, with their columns in reverse order."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, file_name in TSV_FILE_NAMES.items():
        rows = build_raw_table(name, tables.get(name, [])).to_pylist()
        columns = [
            column
            for column in reversed(RAW_SCHEMAS[name].names)
            if column != ORDER_COLUMN
        ]
        with open(data_dir / file_name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file,
                columns,
                extrasaction="ignore",
                delimiter="\t",
                lineterminator="\n",
            )
            writer.writeheader()
            writer.writerows(sorted(rows, key=lambda row: row.get(ORDER_COLUMN, 0)))
    return str(data_dir)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def expected_rows(data_dir: str, name: str, sql: str | None = None) -> list[tuple]:
    """Return the rows of a named reference query, or of custom ``sql`` built on those queries."""
    with connect_duckdb(data_dir) as connection:
        return collect_rows(connection.execute(duckdb_sql(name, sql)).fetchall())


def collect_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows in order, converting all nested values to tuples."""
    return [
        _to_nested_tuples(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return _to_nested_tuples(list(value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    approx_expected = [
        tuple(map(approx_if_float, row))
        for row in sorted(collect_rows(expected), key=sort_key)
    ]
    assert sorted(collect_rows(actual), key=sort_key) == approx_expected


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextlib.contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
