"""Standard reports over ``data_dir``, a directory of either raw or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.reporting import leaders, summary
from grantbook.sources.scratch import output_path
from grantbook.sources.single_file import write_json_file
from grantbook.tables import open_tables


def top_inventors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` inventors by patent count."""
    return leaders.top_inventors(open_tables(spark, data_dir), n)


def top_companies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` companies by patent count."""
    return leaders.top_companies(open_tables(spark, data_dir), n)


def top_countries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by patent count, based on inventor location."""
    return leaders.top_countries(open_tables(spark, data_dir), n)


def top_inventor_per_country(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Find each country's top inventor and return the ``n`` with the most patents."""
    return leaders.top_inventor_per_country(open_tables(spark, data_dir), n)


def inventor_ranking(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` inventors with their rank, dense rank and decile among all inventors."""
    return leaders.inventor_ranking(open_tables(spark, data_dir), n)


def inventor_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inventor's rank, dense rank and decile by patent count."""
    return leaders.inventor_ranking(open_tables(spark, data_dir))


def yearly_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granted patents per year."""
    return summary.yearly_grants(open_tables(spark, data_dir))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of patents, inventors and companies."""
    return summary.totals(open_tables(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries, each with its percentage of their combined patent count."""
    return summary.country_share(open_tables(spark, data_dir), n)


def summary_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the totals and three top-10 lists to one JSON file in ``out_dir`` and read it back."""
    tables = open_tables(spark, data_dir)
    n = summary.SUMMARY_LIST_LENGTH
    document = summary.build_summary_document(
        summary.totals(tables),
        leaders.top_inventors(tables, n),
        leaders.top_companies(tables, n),
        leaders.top_countries(tables, n),
    )
    path = output_path(spark, out_dir, "summary_report.json")
    write_json_file(document, path)
    return spark.read.json(path, summary.SUMMARY_SCHEMA, multiLine=True)
