"""Apply the revisions in ``data_dir`` to the cleaned patents from the same directory.

Tables are written to ``out_dir``, which defaults to the application's scratch directory. The first
call performs the initial load. Later calls with the same directory merge only new revisions, so
calls are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ntz

from grantbook.options import get_session_options
from grantbook.revisions.company_counts import CompanyYearCounts, build_ownership_links
from grantbook.revisions.feed import revision_history
from grantbook.revisions.store import RevisedPatents, diff_patents, with_revisions
from grantbook.sources.parquet import store_parquet
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import materialize, output_path
from grantbook.tables import open_tables


def _init_patent_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> RevisedPatents:
    tables = open_tables(spark, data_dir)
    patents = RevisedPatents(
        spark, output_path(spark, out_dir, "revised"), tables.options
    )
    if not patents.version:
        patents.load(tables["patents"])
    return patents


def _read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawFolder(spark, data_dir).read("patent_revisions")


def merge_patent_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge upserts and withdrawals into the stored patents and return the result."""
    patents = _init_patent_store(spark, data_dir, out_dir)
    patents.merge(_read_revision_feed(spark, data_dir))
    return patents.read()


def patents_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-01"
) -> DataFrame:
    """Return the patents with revisions applied up to ``as_of``, to reproduce a past report."""
    tables = open_tables(spark, data_dir)
    within_cutoff = col("revised_at") <= to_timestamp_ntz(lit(as_of))
    feed = _read_revision_feed(spark, data_dir).where(within_cutoff)
    return with_revisions(tables["patents"], feed, tables.options)


def patent_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every revised version of each patent with its validity period."""
    history = revision_history(
        _read_revision_feed(spark, data_dir),
        get_session_options(spark).missing_spellings,
    )
    return store_parquet(history, output_path(spark, out_dir, "revision_history"))


def revision_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Merge the revisions and return the patents that were added, removed or changed.

    The baseline is table version ``since``, which defaults to the last full load.
    """
    patents = _init_patent_store(spark, data_dir, out_dir)
    patents.merge(_read_revision_feed(spark, data_dir))
    base_version = patents.loaded_version if since is None else since
    revised_ids = materialize(patents.revised_since(base_version), "revised")
    return diff_patents(
        patents.read(base_version, only=revised_ids), patents.read(only=revised_ids)
    )


def refresh_company_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Refresh patent counts per company and year, and return them before and after the revisions.

    The baseline is version ``since`` of the patents table, which defaults to the last full load.
    """
    patents = _init_patent_store(spark, data_dir, out_dir)
    links = build_ownership_links(RawFolder(spark, data_dir), patents.options)
    counts = CompanyYearCounts(
        spark, output_path(spark, out_dir, "company_counts"), patents, links
    )
    counts.update()
    patents.merge(_read_revision_feed(spark, data_dir))
    counts.update()
    before = counts.read_as_of(patents.loaded_version if since is None else since)
    before = before.withColumnRenamed("patents", "patents_before")
    after = counts.read().withColumnRenamed("patents", "patents_after")
    return before.join(after, ["assignee_id", "year"], "full").fillna(0)
