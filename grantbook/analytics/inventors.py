"""Inventors' careers and their moves between companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    countDistinct,
    expr,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    zeroifnull,
)

from grantbook.operators.joins import skew_join
from grantbook.operators.pairs import partner_counts
from grantbook.operators.sequences import OrderedGroups
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables


def inventor_careers(tables: PatentTables) -> DataFrame:
    """Summarise patents, active years, longest streak, companies and co-inventors per inventor."""
    links = materialize(tables.dated_links("inventors"), "links")
    inventor_window = Window.partitionBy("inventor_id").orderBy("year")
    # Gaps and islands: year minus row number is constant within a streak of consecutive years.
    activity = (
        links.groupBy("inventor_id", "year")
        .count()
        .withColumn("streak", col("year") - row_number().over(inventor_window))
        .withColumn(
            "length", F.count("*").over(Window.partitionBy("inventor_id", "streak"))
        )
        .groupBy("inventor_id")
        .agg(
            F.sum("count").alias("patent_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("active_years"),
            F.max("length").alias("longest_streak"),
        )
    )
    owners = (
        tables.identified("companies").select("patent_id", "assignee_id").distinct()
    )
    company_counts = (
        skew_join(links, owners, "patent_id")
        .groupBy("inventor_id")
        .agg(countDistinct("assignee_id").alias("company_count"))
    )
    coinventor_counts = partner_counts(links, "patent_id", "inventor_id")
    return (
        activity.join(company_counts, "inventor_id", "left")
        .join(
            coinventor_counts.withColumnRenamed("partners", "coinventor_count"),
            "inventor_id",
            "left",
        )
        .fillna(0, ["company_count", "coinventor_count"])
    )


def inventor_retention(tables: PatentTables, last_year: int | None = None) -> DataFrame:
    """Compute yearly retention of inventors whose first patent falls in each cohort year.

    Results run through ``last_year``, which defaults to the latest year with inventor activity.
    Raw tables include pre-cohort patents. Stored tables do not, so their results are flagged as
    ``censored``: some inventors counted as new have earlier patents.
    """
    history = tables.of_all_years()
    debut_year = F.min("year").over(Window.partitionBy("inventor_id"))
    active_counts = (
        (history or tables)
        .with_year(tables.identified("inventors"))
        .groupBy("inventor_id", "year")
        .agg(debut_year.alias("debut_year"))
        .groupBy("debut_year", "year")
        .count()
    )
    end_year = coalesce(lit(last_year), F.max("year").over(Window.partitionBy()))
    count = zeroifnull(
        try_element_at("by_year", col("debut_year") + col("years_later"))
    )
    return (
        active_counts.withColumn("end", end_year)
        .where(col("debut_year").between(tables.options.min_grant_year, col("end")))
        .groupBy("debut_year", "end")
        .agg(map_from_entries(collect_list(struct("year", "count"))).alias("by_year"))
        .withColumn("years_later", expr("explode(sequence(0, end - debut_year))"))
        .select(
            "debut_year",
            "years_later",
            count.alias("inventor_count"),
            (100 * count / expr("by_year[debut_year]")).alias("retained_pct"),
            lit(history is None).alias("censored"),
        )
    )


def inventor_company_moves(tables: PatentTables) -> DataFrame:
    """Count inventor moves between each pair of companies, based on consecutive patents.

    Only patents with a valid grant date and exactly one company are used. Other patents are
    skipped without breaking the sequence.
    """
    sole_owners = (
        tables.identified("companies")
        .groupBy("patent_id")
        .agg(
            F.min("assignee_id").alias("to_company"),
            F.max("assignee_id").alias("last_owner"),
        )
        .where("to_company = last_owner")
    )
    patents = tables.grants.where("grant_date IS NOT NULL").join(
        sole_owners, "patent_id"
    )
    inventor_patents = (
        skew_join(tables.identified("inventors"), patents, "patent_id")
        .select("inventor_id", "grant_date", "patent_id", "to_company")
        .distinct()
    )
    return (
        OrderedGroups.of(inventor_patents, ["inventor_id"], ["grant_date", "patent_id"])
        .with_previous("from_company", "to_company")
        .rows.where("from_company != to_company")
        .groupBy("from_company", "to_company")
        .agg(
            F.count("*").alias("move_count"),
            countDistinct("inventor_id").alias("inventor_count"),
            F.min("grant_date").alias("first_move"),
            F.max("grant_date").alias("last_move"),
        )
    )
