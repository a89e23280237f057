"""Trend and profile queries over ``data_dir``, a directory of raw or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.analytics import (
    companies,
    countries,
    facts,
    inventors,
    sketches,
    technology,
    trends,
)
from grantbook.sources.parquet import store_parquet
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import output_path
from grantbook.tables import CleanedTables, open_tables


def patent_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table, with one row per patent, and write it to ``out_dir``."""
    facts_df = facts.patent_facts(open_tables(spark, data_dir))
    return store_parquet(facts_df, output_path(spark, out_dir, "patent_facts"))


def monthly_grant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly grants per type, with trailing 12-month and running totals."""
    return trends.monthly_grant_trend(open_tables(spark, data_dir))


def grant_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact patent and inventor counts for every combination of year, type and country."""
    return trends.grant_cube(open_tables(spark, data_dir))


def grant_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing-to-grant lag statistics per grant year and patent type."""
    return trends.grant_lag_by_year(open_tables(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count and mean age of patents filed but not yet granted."""
    return trends.pending_backlog(open_tables(spark, data_dir))


def team_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, international and unassigned patents per year and inventor team size."""
    return trends.team_size_by_year(open_tables(spark, data_dir))


def country_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole and fractional patent counts, global share and growth per country and year."""
    return countries.country_yearly_trends(open_tables(spark, data_dir))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-invented patents for each pair of countries."""
    return countries.country_collaboration(open_tables(spark, data_dir))


def inventor_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly inventor migration between countries."""
    return countries.inventor_country_flows(open_tables(spark, data_dir))


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing country from the inventor's nearest patent with a known country."""
    return countries.fill_missing_countries(open_tables(spark, data_dir))


def company_ranking_by_year(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Return the top ``n`` companies per year, with their prior-year count and rank."""
    return companies.company_ranking_by_year(open_tables(spark, data_dir), n)


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patent ownership concentration metrics per year."""
    return companies.ownership_concentration(open_tables(spark, data_dir))


def company_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's patents, co-owned patents, inventors, countries and active years."""
    return companies.company_portfolios(open_tables(spark, data_dir))


def company_co_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared patent count, portfolio shares and year range for each co-owner pair."""
    return companies.company_co_ownership(open_tables(spark, data_dir))


def top_inventors_per_company(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each company's top ``n`` inventors, with each inventor's share of its patents."""
    return companies.top_inventors_per_company(open_tables(spark, data_dir), n)


def inventor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise patents, active years, longest streak, companies and co-inventors per inventor."""
    return inventors.inventor_careers(open_tables(spark, data_dir))


def inventor_retention(
    spark: SparkSession, data_dir: str, last_year: int | None = None
) -> DataFrame:
    """Compute the retention of each year's new inventors over subsequent years."""
    return inventors.inventor_retention(open_tables(spark, data_dir), last_year)


def inventor_company_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventor moves between companies, inferred from the owners of consecutive patents."""
    return inventors.inventor_company_moves(open_tables(spark, data_dir))


def technology_leaders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` companies by patent count in each technology subclass."""
    return technology.technology_leaders(open_tables(spark, data_dir), n)


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patent count, share and growth per technology subclass and year."""
    return technology.technology_trends(open_tables(spark, data_dir))


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each technology's share of a country's patents with its global share."""
    return technology.country_specialisation(open_tables(spark, data_dir))


def patent_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patent's new technology group pairs and their reuse in later years."""
    return technology.patent_novelty(open_tables(spark, data_dir))


def company_rivals(
    spark: SparkSession, data_dir: str, n: int = 5, min_patents: int = 10
) -> DataFrame:
    """Find the ``n`` most similar technology portfolios per company meeting ``min_patents``."""
    return technology.find_similar_companies(
        open_tables(spark, data_dir), n, min_patents
    )


def approx_country_year_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches to ``out_dir`` and estimate distinct patents and inventors per rollup."""
    sketches_df = sketches.country_year_sketches(open_tables(spark, data_dir))
    stored_df = store_parquet(
        sketches_df, output_path(spark, out_dir, "country_year_sketches")
    )
    return sketches.estimate_rollups(stored_df)


def approx_grant_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of filing-to-grant lag per company."""
    return sketches.company_lag_quantiles(open_tables(spark, data_dir))


def approx_heavy_companies(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Estimate the heavy-hitter companies in the raw ownership file, before any join.

    By default every company with at least 0.5% of the rows is listed, and none with less than 0.4%.
    """
    owners = CleanedTables(RawFolder(spark, data_dir)).unscoped("companies")
    return sketches.frequent_values(owners, "assignee_id", min_share)
