"""Reconciliation metrics computed from job outputs, used to validate a run or compare two runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from grantbook.cleaning.files import CleanCsvStore
from grantbook.operators.joins import union_all
from grantbook.plans.publish import CSV_REPORTS, ReportFolder
from grantbook.schemas import CORE_TABLES
from grantbook.sources.warehouse import Warehouse

ColumnMetrics = Callable[[Column, int], dict[str, Column]]


def _profile_columns(
    table_name: str, df: DataFrame, metrics_fn: ColumnMetrics
) -> DataFrame:
    """Return one row per column: row count, null count and ``metrics_fn(string_col, position)``."""

    def profile_column(name: str, position: int) -> Column:
        metrics = {
            "table_name": lit(table_name),
            "column_name": lit(name),
            "row_count": count("*"),
            "null_count": count_if(isnull(name)),
            **metrics_fn(col(name).cast("string"), position),
        }
        return struct(
            *[expr.alias(metric_name) for metric_name, expr in metrics.items()]
        )

    profiles = array(
        *[profile_column(name, position) for position, name in enumerate(df.columns, 1)]
    )
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def profile_clean_files(csv_store: CleanCsvStore) -> DataFrame:
    """Return row, null, distinct and character counts for each column of the clean CSV tables."""

    def build_metrics(string_col: Column, _position: int) -> dict[str, Column]:
        return {
            "distinct_count": countDistinct(string_col),
            "char_count": coalesce(F.sum(length(string_col)), lit(0)),
        }

    return union_all(
        _profile_columns(name, csv_store.read(name), build_metrics)
        for name in CORE_TABLES
    )


def profile_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse column's position, row and null counts, and lexicographic min/max."""

    def build_metrics(string_col: Column, position: int) -> dict[str, Column]:
        return {
            "column_position": lit(position),
            "min_value": F.min(string_col),
            "max_value": F.max(string_col),
        }

    return union_all(
        _profile_columns(name, warehouse.read(name), build_metrics)
        for name in CORE_TABLES
    ).select(
        "table_name",
        "column_name",
        "column_position",
        "row_count",
        "null_count",
        "min_value",
        "max_value",
    )


def read_report_records(reports: ReportFolder) -> DataFrame:
    """Union the four CSV reports into one DataFrame, filling missing columns with null."""
    return union_all(
        reports.read_csv(name)
        .withColumnRenamed("patents_granted", "patents")
        .withColumn("report", lit(name))
        for name in CSV_REPORTS
    ).select("report", "position", "name", "country", "year", "patents")


def compute_refresh_metrics(warehouse: Warehouse, reports: ReportFolder) -> DataFrame:
    """Return a refresh's table, summary and report counts as ``section``, ``item``, ``amount``."""
    table_count_dfs = [
        warehouse.read(name).select(
            lit("table").alias("section"),
            lit(name).alias("item"),
            count("*").alias("amount"),
        )
        for name in CORE_TABLES
    ]
    totals_df = reports.read_summary().unpivot(
        lit("summary").alias("section"),
        ["total_patents", "total_inventors", "total_companies"],
        "item",
        "amount",
    )
    report_counts_df = read_report_records(reports).select(
        col("report").alias("section"),
        coalesce("country", coalesce("year", "position").cast("string")).alias("item"),
        col("patents").alias("amount"),
    )
    return union_all([*table_count_dfs, totals_df, report_counts_df])
