"""Entry points for cleaning individual tables.

Each ``clean_*`` function reads the raw tables in ``data_dir``, overwrites the table's CSV files in
``clean_dir`` (default: a scratch directory) and returns the written rows. To clean all tables in a
directory, see :mod:`grantbook.plans.clean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.cleaning.files import CleanCsvStore
from grantbook.cleaning.rules import get_cleaning_rule
from grantbook.operators.joins import union_all
from grantbook.options import get_session_options
from grantbook.sources import shards
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import output_path, scratch_path
from grantbook.tables import open_tables


def _clean_to_csv(
    spark: SparkSession, data_dir: str, table: str, clean_dir: str | None
) -> DataFrame:
    store = CleanCsvStore(spark, clean_dir or scratch_path(spark, "clean"))
    store.write(table, open_tables(spark, data_dir)[table])
    return store.read(table)


def clean_patents(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return patents granted in 2015 or later, with grant year. Their IDs define the cohort."""
    return _clean_to_csv(spark, data_dir, "patents", clean_dir)


def clean_abstracts(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return the abstracts of cohort patents."""
    return _clean_to_csv(spark, data_dir, "abstracts", clean_dir)


def clean_inventors(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return deduplicated inventor records for cohort patents, with full names."""
    return _clean_to_csv(spark, data_dir, "inventors", clean_dir)


def clean_locations(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return distinct (location, country) pairs."""
    return _clean_to_csv(spark, data_dir, "locations", clean_dir)


def clean_companies(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return deduplicated assignee records for organisations that own cohort patents."""
    return _clean_to_csv(spark, data_dir, "companies", clean_dir)


def clean_applications(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Return each cohort patent's first plausible filing date in file order."""
    return _clean_to_csv(spark, data_dir, "applications", clean_dir)


def build_relationships(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Build the link table that pairs each patent's inventors with its companies."""
    return _clean_to_csv(spark, data_dir, "relationships", clean_dir)


def scan_tsv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the records of all patent shards, quarantining rejected shards in ``out_dir``."""
    files_df = RawFolder(spark, data_dir).read("patent_files")
    shards.quarantine_refused_files(
        files_df, output_path(spark, out_dir, "refused_files")
    )
    return shards.scan_files(files_df, get_session_options(spark).missing_spellings)


def union_patent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and clean the main patent file (null ``file_id``) and all patent shards."""
    raw_folder = RawFolder(spark, data_dir)
    rule = get_cleaning_rule("patents", get_session_options(spark))
    shards_df = shards.scan_files(
        raw_folder.read("patent_files"), rule.missing_spellings
    )
    dfs = [raw_folder.read(rule.source, rule.needs), shards_df]
    return rule.screen(union_all(dfs)).select("file_id", *rule.columns)
