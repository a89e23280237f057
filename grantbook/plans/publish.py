"""Report job: publish four CSV reports and a JSON summary from the warehouse tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from grantbook.reporting import leaders, summary
from grantbook.session import run_concurrently
from grantbook.sources.delimited import read_csv
from grantbook.sources.files import Location
from grantbook.sources.scratch import materialize
from grantbook.sources.single_file import write_csv_file, write_json_file
from grantbook.sources.warehouse import Warehouse
from grantbook.tables import StoredTables

# Report names and schemas. Downstream consumers depend on these file names and headers.
CSV_REPORTS = {
    "top_inventors": "name STRING, patents BIGINT",
    "top_companies": "name STRING, patents BIGINT",
    "country_trends": "country STRING, patents BIGINT",
    "yearly_trends": "year INT, patents_granted BIGINT",
}
SUMMARY_REPORT = "summary_report"


class ReportFolder:
    """A directory of published reports, with a single file per report."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def report_path(self, name: str) -> str:
        """Return the file path of a report."""
        return f"{self.path}/{name}.{'json' if name == SUMMARY_REPORT else 'csv'}"

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV report, adding each record's 1-based ``position`` in the file."""
        df = read_csv(self.spark, self.report_path(name), CSV_REPORTS[name])
        position = row_number().over(Window.orderBy(monotonically_increasing_id()))
        return df.withColumn("position", position.cast("long"))

    def read_summary(self) -> DataFrame:
        """Read the JSON summary as a single-row DataFrame."""
        path = self.report_path(SUMMARY_REPORT)
        return self.spark.read.json(path, summary.SUMMARY_SCHEMA, multiLine=True)

    def summary_as_dict(self) -> dict:
        """Read the JSON summary as a dict."""
        return json.loads(
            Location(self.spark, self.report_path(SUMMARY_REPORT)).read_text()
        )


def publish_reports(
    spark: SparkSession,
    table_dir: str,
    report_dir: str,
    name_limit: int = 10,
    country_limit: int = 20,
) -> ReportFolder:
    """Overwrite the reports in ``report_dir``.

    ``name_limit`` caps the inventor and company rankings, and ``country_limit`` the country ranking.
    All results are materialized once before any report is written, so the CSV reports and the JSON
    summary are always consistent, and a failed computation leaves the existing reports intact.
    """
    tables = StoredTables(Warehouse(spark, table_dir))
    reports = ReportFolder(spark, report_dir)
    queries = {
        "totals": summary.totals(tables),
        "top_inventors": leaders.top_inventors(tables, name_limit),
        "top_companies": leaders.top_companies(tables, name_limit),
        "country_trends": leaders.top_countries(tables, country_limit),
        "yearly_trends": summary.yearly_grants(tables),
    }
    results = run_concurrently(
        spark, lambda name: materialize(queries[name], name), queries
    )

    def write_report(name: str) -> None:
        if name == SUMMARY_REPORT:
            sections = ("totals", "top_inventors", "top_companies", "country_trends")
            document = summary.build_summary_document(
                *(results[section] for section in sections)
            )
            write_json_file(document, reports.report_path(name))
        else:
            write_csv_file(
                results[name].withColumnRenamed("patent_count", "patents"),
                reports.report_path(name),
                columns=StructType.fromDDL(CSV_REPORTS[name]).names,
                order_by="year" if name == "yearly_trends" else "position",
            )

    run_concurrently(spark, write_report, [*CSV_REPORTS, SUMMARY_REPORT])
    return reports
