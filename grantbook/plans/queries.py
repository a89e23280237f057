"""Jobs that load, export or publish the tables in ``data_dir`` and return their results.

Output locations default to the application's scratch directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from grantbook.operators.joins import union_all
from grantbook.operators.ranking import descending_sort_keys
from grantbook.plans import figures, publish, samples
from grantbook.plans.clean import ensure_warehouse
from grantbook.plans.update import update_from_revisions
from grantbook.reporting.sql_script import run_sql, standard_queries
from grantbook.schemas import CORE_TABLES
from grantbook.session import run_concurrently
from grantbook.sources.bucketed import MIN_BUCKETS
from grantbook.sources.link_store import LOOKUP_COLUMNS, LinkStore
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import materialize, output_path, scratch_path
from grantbook.sources.warehouse import LINK_LOOKUP, Warehouse
from grantbook.tables import open_tables


def publish_reports(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Publish the CSV and JSON reports from the warehouse, and return the CSV records."""
    warehouse = ensure_warehouse(
        spark, data_dir, ["patents", "inventors", "locations", "companies"]
    )
    report_dir = report_dir or scratch_path(spark, "reports")
    return figures.read_report_records(
        publish.publish_reports(spark, warehouse.path, report_dir)
    )


def partitioned_year_lookup(
    spark: SparkSession, data_dir: str, year: int = 2020, table_dir: str | None = None
) -> DataFrame:
    """Write the patents partitioned by grant year, and read one year using partition pruning."""
    return ensure_warehouse(spark, data_dir, ["patents"], table_dir).patents_of_year(
        year
    )


def relationship_lookup(
    spark: SparkSession,
    data_dir: str,
    ids: Mapping[str, str] | None = None,
    buckets: int = MIN_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Bucket the link table for lookups, and return all links of a patent, inventor and company.

    ``ids`` maps ``patent``, ``inventor`` or ``company`` to the ID to look up, and defaults to the
    ID of each type with the most links. A lookup reads one of ``buckets`` directories. A loaded
    warehouse already has this layout, so nothing is written for it unless ``out_dir`` is given.
    """
    warehouse, links_df = (
        Warehouse(spark, data_dir),
        open_tables(spark, data_dir)["relationships"],
    )
    if warehouse.has(LINK_LOOKUP) and not out_dir:
        fetch_links = warehouse.links_of
    else:
        link_store = LinkStore(spark, output_path(spark, out_dir, LINK_LOOKUP))
        link_store.store(links_df := materialize(links_df, "links"), buckets)
        fetch_links = link_store.lookup
    ids = ids or {
        entity: _most_frequent_value(links_df, column)
        for entity, column in LOOKUP_COLUMNS.items()
    }
    return union_all(
        fetch_links(entity, key).select(lit(entity).alias("lookup_by"), "*")
        for entity, key in ids.items()
    )


def location_lookup(
    spark: SparkSession,
    data_dir: str,
    location_id: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Return the inventors at a location, with their patents and companies.

    ``location_id`` defaults to the most frequent location in the inventors table. Raw tables are
    first written in the same layout as the load job uses. An existing warehouse is only read.
    """
    table_names = ["patents", "inventors", "companies", "relationships", LINK_LOOKUP]
    warehouse = ensure_warehouse(spark, data_dir, table_names, table_dir)
    if location_id is None:
        location_id = _most_frequent_value(warehouse.read("inventors"), "location_id")
    return warehouse.inventors_at(str(location_id))


def _most_frequent_value(df: DataFrame, column: str) -> str:
    """Return the most frequent non-null value (smallest on ties), or an empty string if none."""
    counts_df = df.select(column).dropna().groupBy(column).count()
    top_row = counts_df.orderBy(*descending_sort_keys("count", column)).first()
    return top_row[column] if top_row else ""


def refresh_from_revisions(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Apply the revisions to the warehouse and reports, and return the refresh metrics.

    If ``table_dir`` has no tables yet, it is first loaded with the unrevised data.
    """
    warehouse = Warehouse(spark, table_dir or scratch_path(spark, "tables"))
    revisions_df = RawFolder(spark, data_dir).read("patent_revisions")
    if not all(map(warehouse.has, CORE_TABLES)):
        ensure_warehouse(spark, data_dir, CORE_TABLES, warehouse.path)
    reports = publish.ReportFolder(spark, report_dir or scratch_path(spark, "reports"))
    update_from_revisions(spark, revisions_df, data_dir, warehouse.path, reports.path)
    return figures.compute_refresh_metrics(warehouse, reports)


def sql_over_tables(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Run the seven standard SQL queries against the warehouse, and summarize each result.

    For the full results, or to run custom SQL, see :mod:`grantbook.reporting.sql_script`.
    """
    warehouse = ensure_warehouse(spark, data_dir, CORE_TABLES, table_dir)
    metric_cols = {"yearly_grants": "patents_granted", "patent_details": "year"}

    def summarize_result(name: str, result_df: DataFrame) -> DataFrame:
        value = col(metric_cols.get(name, "patent_count")).cast("long")
        return result_df.select(
            lit(name).alias("query_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(value), lit(0)).alias("value_sum"),
            F.max(value).alias("value_max"),
        )

    results = run_sql(spark, warehouse.path, standard_queries())
    return union_all(
        summarize_result(name, result_df) for name, result_df in results.items()
    )


def export_clean_samples(
    spark: SparkSession, data_dir: str, size: int = 10_000, out_dir: str | None = None
) -> DataFrame:
    """Export CSV samples of four clean tables, and validate each against its source table."""
    tables = open_tables(spark, data_dir)

    def export_and_validate(name: str) -> DataFrame:
        source_df = materialize(tables[name], name)
        path = output_path(spark, out_dir, f"{name}_sample.csv")
        sample_df = samples.export_sample(source_df, path, size)
        return samples.check_sample(sample_df, source_df).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(spark, export_and_validate, samples.SAMPLED_TABLES).values()
    )
