"""Streaming aggregations: weekly grants, patents per country and top companies.

The distinct counts keep every (group, patent) pair in deduplication state, which grows with the
data. Keying state by the pair spreads a skewed country or company across all state partitions.
Only new pairs are looked up in the cohort and added to the stored counts.
"""

from __future__ import annotations

from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, to_json, trunc
from pyspark.sql.streaming import DataStreamWriter

from grantbook.functions.dates import calendar_date
from grantbook.operators.joins import union_all
from grantbook.operators.ranking import descending_sort_keys, top_rows
from grantbook.sources.scratch import TemporaryTables
from grantbook.sources.versioned import VersionedTable
from grantbook.streaming.job import CohortJob, StreamJob


class _PublishedCountsJob(StreamJob):
    """Base class for jobs that atomically overwrite a small result table after each batch."""

    schema: ClassVar[str]

    @cached_property
    def _result(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/result", self.schema)

    def read(self) -> DataFrame:
        return self._result.read()


class WeeklyGrants(_PublishedCountsJob):
    """Counts patent rows by grant year and week.

    ``week_start`` is the Monday on or before the grant date, or null if the date is invalid.
    """

    feeds = ("raw_patents",)
    schema = "year INT, week_start DATE, patents_granted BIGINT"

    def writer(self, raw_patents: DataFrame) -> DataStreamWriter:
        counts_df = (
            self._screen("patents", raw_patents)
            .groupBy(
                "year", trunc(calendar_date("patent_date"), "week").alias("week_start")
            )
            .agg(count("*").alias("patents_granted"))
        )
        return counts_df.writeStream.outputMode("complete").foreachBatch(
            self._result.replace
        )


def _is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    latest_commit = table.latest()
    return latest_commit is not None and latest_commit.source_version >= batch_id


class CountryCounts(_PublishedCountsJob, CohortJob):
    """Counts distinct cohort patents per country."""

    feeds = ("raw_inventors",)
    schema = "country STRING, patent_count BIGINT"

    def arrivals(self, raw_inventors: DataFrame) -> DataFrame:
        joined_df = self._screen("inventors", raw_inventors).join(
            self._locations(), "location_id"
        )
        return joined_df.select("country", "patent_id").dropDuplicates()

    def absorb(
        self, batch_df: DataFrame, batch_id: int, staging: TemporaryTables
    ) -> None:
        if not _is_batch_committed(self._result, batch_id):
            union_df = self.read().union(batch_df.select("country", lit(1)))
            totals_df = union_df.groupBy("country").agg(
                F.sum("patent_count").alias("patent_count")
            )
            self._result.replace(totals_df, batch_id)


class CompanyLeaderboard(_PublishedCountsJob, CohortJob):
    """Maintains the top ``length`` companies by number of distinct cohort patents."""

    feeds = ("raw_assignees",)
    schema = "position BIGINT, assignee_id STRING, name STRING, patent_count BIGINT"
    length = 20

    @cached_property
    def _totals(self) -> VersionedTable:
        schema = "company STRING, assignee_id STRING, name STRING, patent_count BIGINT"
        return self._keyed_table("totals", schema, "company")

    def arrivals(self, raw_assignees: DataFrame) -> DataFrame:
        df = self._screen("companies", raw_assignees).select(
            "assignee_id", "patent_id", "name"
        )
        return df.dropDuplicates(["assignee_id", "patent_id"])

    def absorb(
        self, batch_df: DataFrame, batch_id: int, staging: TemporaryTables
    ) -> None:
        def agg_by_company(df: DataFrame, count_expr: Column) -> DataFrame:
            # Table keys must be non-null. JSON-encode the ID so the null-ID group also gets a key.
            key = to_json(array("assignee_id")).alias("company")
            agg_exprs = F.min("name").alias("name"), count_expr.alias("patent_count")
            return df.groupBy("assignee_id").agg(key, *agg_exprs)

        deltas = staging.write(agg_by_company(batch_df, count("*")))
        totals = self._totals.lookup(deltas)
        if not _is_batch_committed(self._totals, batch_id):
            totals = staging.write(
                agg_by_company(totals.unionByName(deltas), F.sum("patent_count"))
            )
            self._totals.upsert(totals, batch_id)
        # Counts never decrease, so only the previous top N and the updated companies can qualify.
        candidates = agg_by_company(
            union_all([totals, self.read()]), F.max("patent_count")
        )
        top_n = top_rows(
            candidates, self.length, descending_sort_keys("patent_count", "assignee_id")
        )
        self._result.replace(top_n, batch_id)
