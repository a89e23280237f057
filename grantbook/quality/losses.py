"""Audits of data loss during cleaning: row counts per stage, missing values and dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
)

from grantbook.cleaning.rules import CleaningRule, filter_to_cohort
from grantbook.functions.missing import is_missing_marker, text_columns
from grantbook.operators.counting import find_duplicate_rows
from grantbook.operators.joins import skew_join, union_all
from grantbook.sources.scratch import materialize
from grantbook.tables import ENTITY_ID_COLUMNS, CleanedTables

AUDITED_TABLES = (
    "patents",
    "abstracts",
    "inventors",
    "locations",
    "companies",
    "applications",
)


def _get_audited_rules(tables: CleanedTables) -> list[CleaningRule]:
    return [tables.rule(name) for name in AUDITED_TABLES]


def count_rows_by_stage(tables: CleanedTables) -> DataFrame:
    """Count each table's rows at the ``read``, ``filtered`` and ``stored`` stages."""

    def count_table_rows(rule: CleaningRule) -> DataFrame:
        filtered = tables.with_repeats(rule.table)
        # Group by the table's key to count rows before and after deduplication in one pass.
        key_counts = filtered.groupBy(*rule.unique_by).count()
        stored_expr = "count(*)" if rule.unique_by else "sum(count)"
        clean_counts = key_counts.selectExpr(
            "coalesce(sum(count), 0) AS filtered", f"{stored_expr} AS stored"
        )
        raw_count = tables.raw.read(rule.source, rule.needs).selectExpr(
            "count(*) AS read"
        )
        return union_all(
            _unpivot_stage_counts(rule.table, df) for df in (raw_count, clean_counts)
        )

    link_counts = _unpivot_stage_counts("relationships", _count_links(tables))
    return union_all([*map(count_table_rows, _get_audited_rules(tables)), link_counts])


def _count_links(tables: CleanedTables) -> DataFrame:
    """Count (patent, inventor, company) links, treating a missing side as a single null."""
    entities = union_all(
        tables.unscoped(name).selectExpr(
            "patent_id", f"'{name}' AS side", f"{id_column} AS party"
        )
        for name, id_column in ENTITY_ID_COLUMNS.items()
    )
    counts = [
        greatest(count_if(col("side") == name), lit(1)) for name in ENTITY_ID_COLUMNS
    ]
    return (
        tables.scoped(entities)
        .distinct()
        .groupBy("patent_id")
        .agg((counts[0] * counts[1]).alias("links"))
        .selectExpr("coalesce(sum(links), 0) AS stored")
    )


def _unpivot_stage_counts(table: str, counts: DataFrame) -> DataFrame:
    return counts.unpivot(
        lit(table).alias("table_name"), counts.columns, "stage", "row_count"
    )


def count_missing_values(tables: CleanedTables) -> DataFrame:
    """Count each missing-value marker, and nulls as ``(null)``, per raw table and string column."""

    def unpivot_text_columns(source: str) -> DataFrame:
        raw_df = tables.raw.read(source)
        table_name = lit(source).alias("table_name")
        return raw_df.unpivot(
            table_name, text_columns(raw_df), "column_name", "spelling"
        )

    is_missing = is_missing_marker("spelling", tables.options.missing_spellings)
    return (
        union_all(
            unpivot_text_columns(rule.source) for rule in _get_audited_rules(tables)
        )
        .where(isnull("spelling") | is_missing)
        .fillna("(null)", "spelling")
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )


def dropped_rows(tables: CleanedTables) -> DataFrame:
    """Return each raw row dropped by cleaning: ``table_name``, ``reason`` and a ``raw_values`` map.

    The first matching reason is used: ``not_in_cohort``, then the table's own filter, then
    ``repeat`` for a row removed by deduplication.
    """
    cohort = materialize(tables.cohort, "cohort")
    return union_all(
        _get_dropped_rows(rule, tables.raw.read(rule.source), cohort)
        for rule in _get_audited_rules(tables)
    )


def _get_dropped_rows(
    rule: CleaningRule, raw_df: DataFrame, cohort: DataFrame
) -> DataFrame:
    prepared = rule.prepare(raw_df.withColumn("raw", struct(*raw_df.columns)))
    reason = when(~rule.keep.eqNullSafe(True), rule.drop_reason)
    flagged = prepared
    if rule.cohort_only:
        flagged = skew_join(
            prepared, cohort.withColumn("known", lit(True)), "patent_id", "left"
        )
        reason = when(isnull("known"), "not_in_cohort").otherwise(reason)
    dropped_dfs = [
        flagged.select("raw", reason.alias("reason")).where("reason IS NOT NULL")
    ]

    if rule.unique_by:
        filtered = prepared.where(rule.keep).withColumn("lane", spark_partition_id())
        filtered = filter_to_cohort(filtered, cohort) if rule.cohort_only else filtered
        duplicates = find_duplicate_rows(
            filtered, rule.unique_by, [rule.first_by or "raw"], "lane"
        )
        dropped_dfs.append(duplicates.select("raw", lit("repeat").alias("reason")))

    values = array(*[col("raw")[name].cast("string") for name in raw_df.columns])
    return union_all(dropped_dfs).select(
        lit(rule.table).alias("table_name"),
        "reason",
        map_from_arrays(lit(raw_df.columns), values).alias("raw_values"),
    )
