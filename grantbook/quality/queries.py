"""Data quality checks over the raw tables in ``data_dir``.

Quarantined data is written to ``out_dir``, which defaults to the application's scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from grantbook.quality import identities, integrity, losses
from grantbook.sources import shards
from grantbook.sources.parquet import store_parquet
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import output_path
from grantbook.tables import CleanedTables, open_tables


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows as read, after filtering and as stored."""
    return losses.count_rows_by_stage(CleanedTables(RawFolder(spark, data_dir)))


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that are silently treated as null, per table and column."""
    return losses.count_missing_values(CleanedTables(RawFolder(spark, data_dir)))


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and return counts per table and reason."""
    quarantined = store_parquet(
        losses.dropped_rows(CleanedTables(RawFolder(spark, data_dir))),
        output_path(spark, out_dir, "dropped_rows"),
        partition_by=["table_name", "reason"],
    )
    return quarantined.groupBy("table_name", "reason").agg(
        count("*").alias("row_count")
    )


def validate_tsv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each input shard's quoting and header, and quarantine invalid shards."""
    files = RawFolder(spark, data_dir).read("patent_files")
    shards.quarantine_refused_files(files, output_path(spark, out_dir, "refused_files"))
    return shards.validate_files(files)


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values of the declared keys in the cleaned tables."""
    return integrity.find_key_violations(open_tables(spark, data_dir))


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with no matching patent or location, which joins would silently drop."""
    return integrity.count_orphans(CleanedTables(RawFolder(spark, data_dir)))


def date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patents whose dates pass cleaning but are invalid, conflicting or out of order."""
    return integrity.find_date_violations(open_tables(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count name variants per inventor and company id, with the most common as a stable label."""
    return identities.name_variants(open_tables(spark, data_dir))


def company_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids with near-duplicate names, which may split patent counts in rankings."""
    return identities.company_name_matches(open_tables(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids with near-duplicate names and count each group's patents."""
    return identities.company_groups(open_tables(spark, data_dir))


def split_inventor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of inventor ids that may refer to the same person."""
    return identities.split_inventor_ids(open_tables(spark, data_dir))
