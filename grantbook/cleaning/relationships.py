"""The link table between the inventors and the companies of each patent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantbook.operators.joins import skew_join, union_all


def full_outer_join_on_patent_id(
    inventors_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Return the full outer join of two DataFrames on ``patent_id``.

    Implemented as the union of a left join and an anti join, because Spark can split skewed
    partitions for those join types but not for a full outer join.
    """
    # The count prevents column pruning, so both branches reuse the same scan and shuffle.
    inventor_counts_df = inventors_df.groupBy("patent_id").count().where("count > 0")
    return union_all(
        [
            skew_join(inventors_df, companies_df, "patent_id", "left"),
            skew_join(companies_df, inventor_counts_df, "patent_id", "left_anti"),
        ]
    )


def build_relationships(inventors_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return one row per (patent, inventor, company), with null for a missing inventor or company.

    Null IDs count as a single value. Differences in name spelling, location or assignee type do
    not produce extra rows.
    """
    return full_outer_join_on_patent_id(
        inventors_df.select("patent_id", "inventor_id").distinct(),
        companies_df.select(
            "patent_id", col("assignee_id").alias("company_id")
        ).distinct(),
    )
