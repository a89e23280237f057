"""Incremental update job: apply revisions to the warehouse and reports without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.cleaning.relationships import build_relationships
from grantbook.cleaning.rules import get_cohort_ids, filter_to_cohort, get_cleaning_rule
from grantbook.plans.publish import publish_reports
from grantbook.revisions.store import RevisedPatents
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import TemporaryTables
from grantbook.sources.warehouse import PATENT_TABLES, Warehouse
from grantbook.tables import StoredTables


def update_from_revisions(
    spark: SparkSession,
    revisions_df: DataFrame,
    raw_dir: str,
    table_dir: str,
    report_dir: str,
) -> DataFrame:
    """Apply ``revisions_df`` to all warehouse tables and republish the reports.

    Only rows of revised patents are written, in a single commit across all tables. Rows are deleted
    for patents that leave the cohort and loaded from ``raw_dir`` for those that enter it. Late and
    duplicate revisions are supported, and an interrupted run is completed by the next one.

    Returns all revisions rejected since the load, with the ``reason``.
    """
    warehouse = Warehouse(spark, table_dir)
    raw = RawFolder(spark, raw_dir)
    warehouse.read("patents")
    options = StoredTables(warehouse).options
    revision_store = RevisedPatents(
        spark, f"{warehouse.amendment_folder()}/revisions", options
    )
    revision_store.merge(revisions_df)

    with TemporaryTables(spark) as scratch:
        revised_df, count = scratch.write_counted(
            revision_store.revised_since(warehouse.amended_up_to())
        )
        if count:
            tables = {"patents": scratch.write(revision_store.read(only=revised_df))}
            for name in PATENT_TABLES:
                if name not in ("patents", "relationships") and warehouse.has(name):
                    rule = get_cleaning_rule(name, options)
                    df = rule.screen(raw.read(rule.source, rule.needs))
                    tables[name] = rule.deduplicate(
                        filter_to_cohort(df, get_cohort_ids(tables["patents"]))
                    )
            tables |= {
                name: scratch.write(tables[name]) for name in ("inventors", "companies")
            }
            tables["relationships"] = build_relationships(
                tables["inventors"], tables["companies"]
            )
            warehouse.amend(revised_df, tables, revision_store.version)
    publish_reports(spark, table_dir, report_dir)
    return revision_store.unusable()
