"""Overall totals, yearly grant counts and the nested summary document."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    first,
    sort_array,
    struct,
)

from grantbook.operators.joins import union_all
from grantbook.reporting import leaders
from grantbook.tables import PatentTables

SUMMARY_LIST_LENGTH = 10

SUMMARY_SCHEMA = """
    total_patents BIGINT,
    total_inventors BIGINT,
    total_companies BIGINT,
    top_inventors ARRAY<STRUCT<rank: BIGINT, name: STRING, patents: BIGINT>>,
    top_companies ARRAY<STRUCT<rank: BIGINT, name: STRING, patents: BIGINT>>,
    top_countries ARRAY<STRUCT<rank: BIGINT, country: STRING, patents: BIGINT>>
"""


def yearly_grants(tables: PatentTables) -> DataFrame:
    """Count patent rows per grant year, sorted by year. Duplicates and null ids are included."""
    patents = tables["patents"].where("year IS NOT NULL")
    return (
        patents.groupBy("year").agg(count("*").alias("patents_granted")).orderBy("year")
    )


def totals(tables: PatentTables) -> DataFrame:
    """Count patent rows and distinct non-null inventor and company ids, as a single row."""
    return _merge_single_rows(
        [
            tables["patents"].agg(count("*").alias("total_patents")),
            tables["inventors"].agg(
                countDistinct("inventor_id").alias("total_inventors")
            ),
            tables["companies"].agg(
                countDistinct("assignee_id").alias("total_companies")
            ),
        ]
    )


def country_share(tables: PatentTables, n: int) -> DataFrame:
    """Return each top-``n`` country's percentage of their combined patent count, to one decimal."""
    top_n = leaders.top_countries(tables, n).withColumnRenamed(
        "patent_count", "patents"
    )
    share = 100 * col("patents") / F.sum("patents").over(Window.partitionBy())
    return top_n.withColumn("share_pct", F.round(share, 1))


def build_summary_document(
    totals_df: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Build a single row with the totals and an array of the top 10 entries of each ranking."""
    return _merge_single_rows(
        [
            totals_df,
            _collect_top_list(inventors, "name", "top_inventors"),
            _collect_top_list(companies, "name", "top_companies"),
            _collect_top_list(countries, "country", "top_countries"),
        ]
    )


def _collect_top_list(
    ranking: DataFrame, label_column: str, output_column: str
) -> DataFrame:
    item = struct(
        col("position").alias("rank"),
        label_column,
        col("patent_count").alias("patents"),
    )
    top_n = ranking.where(col("position") <= SUMMARY_LIST_LENGTH)
    return top_n.agg(sort_array(collect_list(item)).alias(output_column))


def _merge_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )
