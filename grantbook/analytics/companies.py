"""Company rankings, portfolios and partnerships. A co-owned patent counts fully for each owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, desc, greatest, least, lit

from grantbook.operators.joins import skew_join
from grantbook.operators.pairs import pairs_within
from grantbook.operators.ranking import (
    descending_sort_keys,
    rank_levels,
    top_rows_per_group,
)
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables


def _yearly_counts(tables: PatentTables) -> DataFrame:
    return (
        tables.with_year(tables.identified("companies"))
        .groupBy("year", "assignee_id")
        .agg(
            F.min("name").alias("name"),
            countDistinct("patent_id").alias("patent_count"),
        )
    )


def company_ranking_by_year(tables: PatentTables, n: int) -> DataFrame:
    """Return the top ``n`` companies per year, with their prior-year count and overall rank."""
    counts = materialize(_yearly_counts(tables), "company-years")
    levels = rank_levels(counts, "patent_count", ["year"])
    previous_year_exprs = ["year + 1 AS year", "patent_count AS previous_count"]
    previous_counts = counts.selectExpr(*previous_year_exprs, "assignee_id")
    previous_ranks = levels.selectExpr(*previous_year_exprs, "rank AS previous_rank")
    # Ranking only a year's top n rows is exact, since any row with a higher count is among them.
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc("patent_count")))
    return (
        top_rows_per_group(
            counts, ["year"], n, descending_sort_keys("patent_count", "assignee_id")
        )
        .withColumn("rank", rank.cast("long"))
        .join(previous_counts, ["year", "assignee_id"], "left")
        .join(previous_ranks, ["year", "previous_count"], "left")
        .fillna(0, "previous_count")
        .select(*counts.columns, "rank", "previous_count", "previous_rank")
    )


def ownership_concentration(tables: PatentTables) -> DataFrame:
    """Compute the top-10 ownership share, Herfindahl-Hirschman index and Gini index per year.

    All three are derived from a histogram of patent counts, avoiding pairwise company comparisons.
    """
    count = col("patent_count").cast("decimal(19)")
    num_tied = col("tied")
    num_above = col("rank") - 1
    num_below = F.sum("tied").over(Window.partitionBy("year")) - num_above - num_tied
    num_in_top_ten = greatest(lit(0), least(num_tied, 10 - num_above))
    num_companies = F.sum(num_tied)
    num_links = F.sum(count * num_tied).cast("double")
    return (
        rank_levels(_yearly_counts(tables), "patent_count", ["year"])
        .withColumn("lead", num_below - num_above)
        .groupBy("year")
        .agg(
            num_companies.alias("company_count"),
            F.sum(col("patent_count") * num_tied).alias("link_count"),
            (F.sum(count * num_in_top_ten) / num_links).alias("top10_share"),
            (F.sum(count * count * num_tied) / (num_links * num_links)).alias("hhi"),
            (F.sum(count * num_tied * col("lead")) / (num_companies * num_links)).alias(
                "gini"
            ),
        )
    )


def company_portfolios(tables: PatentTables) -> DataFrame:
    """Summarise each company's patents, co-owned patents, inventors, countries and active years."""
    links = materialize(
        tables.with_year(tables.identified("companies"))
        .groupBy("patent_id", "assignee_id", "year")
        .agg(F.min("name").alias("name")),
        "links",
    )
    co_owned = (
        links.groupBy("patent_id").agg(F.count("*").alias("owners")).where("owners > 1")
    )
    portfolios = (
        skew_join(links, co_owned, "patent_id", "left")
        .groupBy("assignee_id")
        .agg(
            F.min("name").alias("name"),
            F.count("*").alias("patent_count"),
            F.count("owners").alias("co_owned_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    count_specs = {
        "inventor_count": (tables.inventor_links, "inventor_id"),
        "country_count": (tables.country_links, "country"),
    }
    for name, (entity_links, column) in count_specs.items():
        counts = (
            skew_join(entity_links, links, "patent_id")
            .groupBy("assignee_id")
            .agg(countDistinct(column).alias(name))
        )
        portfolios = portfolios.join(counts, "assignee_id", "left")
    return portfolios.fillna(0, list(count_specs)).select(
        "assignee_id",
        "name",
        "patent_count",
        "co_owned_count",
        *count_specs,
        "first_year",
        "last_year",
    )


def company_co_ownership(tables: PatentTables) -> DataFrame:
    """Compute shared patents per co-owner pair, as a count and a percentage of each portfolio."""
    links = materialize(tables.dated_links("companies"), "links")
    totals = links.groupBy("assignee_id").count()
    return (
        pairs_within(links, ["patent_id", "year"], "assignee_id")
        .selectExpr(
            "a.assignee_id AS assignee_a", "b.assignee_id AS assignee_b", "year"
        )
        .groupBy("assignee_a", "assignee_b")
        .agg(
            F.count("*").alias("shared_patents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .transform(skew_join, totals.toDF("assignee_a", "patents_a"), "assignee_a")
        .transform(skew_join, totals.toDF("assignee_b", "patents_b"), "assignee_b")
        .selectExpr(
            "assignee_a",
            "assignee_b",
            "shared_patents",
            "100 * shared_patents / patents_a AS share_a_pct",
            "100 * shared_patents / patents_b AS share_b_pct",
            "first_year",
            "last_year",
        )
    )


def top_inventors_per_company(tables: PatentTables, n: int) -> DataFrame:
    """Return each company's top ``n`` inventors, with each inventor's share of its patents."""
    owners = tables.company_links.withColumnRenamed("assignee_id", "company_id")
    totals = owners.groupBy("company_id").agg(F.count("*").alias("portfolio"))
    counts = (
        skew_join(tables.inventor_links, owners, "patent_id")
        .groupBy("company_id", "inventor_id")
        .agg(F.count("*").alias("patent_count"))
    )
    return (
        top_rows_per_group(
            counts,
            ["company_id"],
            n,
            descending_sort_keys("patent_count", "inventor_id"),
        )
        .join(totals, "company_id")
        .withColumn("share_pct", 100 * col("patent_count") / col("portfolio"))
        .select("company_id", "position", "inventor_id", "patent_count", "share_pct")
    )
