"""Primary key, foreign key and date checks. Violations are reported but never repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from grantbook.functions.dates import calendar_date
from grantbook.functions.missing import null_if_missing
from grantbook.operators.joins import union_all
from grantbook.schemas import DECLARED_KEYS
from grantbook.tables import CleanedTables, PatentTables

# (child table, column, parent table). The column has the same name in both raw tables.
FOREIGN_KEYS = (
    ("raw_abstracts", "patent_id", "raw_patents"),
    ("raw_inventors", "patent_id", "raw_patents"),
    ("raw_assignees", "patent_id", "raw_patents"),
    ("raw_applications", "patent_id", "raw_patents"),
    ("raw_cpc", "patent_id", "raw_patents"),
    ("raw_inventors", "location_id", "raw_locations"),
)


def find_key_violations(tables: PatentTables) -> DataFrame:
    """Find null and duplicate declared keys. ``distinct_rows`` is 1 for exact duplicates."""

    def check_key(table: str, key: str) -> DataFrame:
        df = tables[table]
        return (
            df.groupBy(df.columns)
            .count()
            .groupBy(lit(table).alias("table_name"), col(key).alias("key_value"))
            .agg(
                when(isnull(key), "null_key")
                .otherwise("duplicate_key")
                .alias("problem"),
                F.sum("count").alias("row_count"),
                count("*").alias("distinct_rows"),
            )
            .where("key_value IS NULL OR row_count > 1")
        )

    return union_all(check_key(table, key) for table, key in DECLARED_KEYS.items())


def count_orphans(tables: CleanedTables) -> DataFrame:
    """Count the null and orphaned rows for each foreign key of the raw tables."""

    def read_key_values(table: str, column: str) -> DataFrame:
        value = null_if_missing(column, tables.options.missing_spellings)
        return tables.raw.read(table, [column]).select(value.alias("value"))

    def check_foreign_key(table: str, column: str, parent: str) -> DataFrame:
        parent_keys = (
            read_key_values(parent, column).distinct().withColumn("known", lit(True))
        )
        return (
            read_key_values(table, column)
            .groupBy("value")
            .count()
            .join(parent_keys, "value", "left")
            .withColumn("orphan", isnotnull("value") & isnull("known"))
            .select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                expr("coalesce(sum(count), 0) AS row_count"),
                expr(
                    "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows"
                ),
                expr("coalesce(sum(count) FILTER (WHERE orphan), 0) AS orphan_rows"),
                count_if("orphan").alias("orphan_values"),
            )
        )

    return union_all(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_date_violations(tables: PatentTables) -> DataFrame:
    """Find missing, invalid, conflicting or out-of-order dates, one row per patent and problem."""
    grant_date = calendar_date("patent_date")
    filing_date = calendar_date("filing_date")
    grants = tables.identified_patents.groupBy("patent_id").agg(
        bool_or(grant_date.isNull()).alias("any_invalid"),
        countDistinct("patent_date").alias("date_texts"),
        F.min(grant_date).alias("first_granted"),
    )
    checks = {
        "invalid_grant_date": col("any_invalid"),
        "conflicting_grant_dates": col("date_texts") > 1,
        "no_filing_date": isnull("filing_date"),
        "invalid_filing_date": isnotnull("filing_date") & filing_date.isNull(),
        "filed_after_grant": filing_date > col("first_granted"),
    }
    violations = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        grants.join(tables["applications"], "patent_id", "left")
        .select("patent_id", explode(violations).alias("problem"))
        .where("problem IS NOT NULL")
    )
