"""Stored patent counts per company and year, updated incrementally from revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from grantbook.cleaning.rules import get_cleaning_rule
from grantbook.operators.joins import skew_join
from grantbook.options import DEFAULT_OPTIONS, CleaningOptions
from grantbook.revisions.store import RevisedPatents
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import materialize
from grantbook.sources.versioned import VersionedTable

_SCHEMA = "assignee_id STRING, year INT, patents BIGINT"
_KEY = ["assignee_id", "year"]


def build_ownership_links(
    raw: RawFolder, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return (patent, company) pairs, including duplicates and patents not yet in the cohort."""
    rule = get_cleaning_rule("companies", options)
    assignees = rule.screen(raw.read(rule.source, rule.needs))
    return assignees.select("patent_id", "assignee_id").dropna()


def _signed_patent_years(patents: DataFrame, sign: int) -> DataFrame:
    return patents.groupBy("patent_id").agg(
        F.min("year").alias("year"), lit(sign).alias("sign")
    )


class CompanyYearCounts:
    """Materialized count of ``patents`` per ``assignee_id`` and ``year`` over the revised patents.

    Each commit records its source version of the patents table. An update applies only the changes
    since that version, so it is idempotent and safe to retry after a crash.
    """

    def __init__(
        self, spark: SparkSession, path: str, patents: RevisedPatents, links: DataFrame
    ):
        self._counts = VersionedTable(spark, path, _SCHEMA, _KEY)
        self._patents = patents
        self._links = links

    def recount(self) -> None:
        """Recompute all counts from the last full load. Required whenever the links change."""
        version = self._patents.loaded_version
        self._counts.replace(self._count_all(version), version)

    def update(self) -> None:
        """Upsert only the counts changed by revisions. After a full load, recompute all first."""
        last_commit = self._counts.latest()
        if (
            last_commit is None
            or last_commit.source_version < self._patents.loaded_version
        ):
            self.recount()
        from_version = self._counts.latest().source_version
        to_version = self._patents.version
        if from_version == to_version:
            return
        revised_ids = materialize(
            self._patents.revised_since(from_version, to_version), "revised"
        )
        decrements = _signed_patent_years(
            self._patents.read(from_version, only=revised_ids), -1
        )
        increments = _signed_patent_years(
            self._patents.read(to_version, only=revised_ids), 1
        )
        deltas = self._tally(decrements.unionByName(increments)).withColumnRenamed(
            "patents", "change"
        )
        updated_counts = (
            deltas.where("change != 0")
            .join(self._counts.read(), _KEY, "left")
            .withColumn("patents", coalesce("patents", lit(0)) + col("change"))
        )
        self._counts.upsert(updated_counts, to_version)

    def read(self) -> DataFrame:
        """Return a snapshot of the current positive counts, unaffected by later updates."""
        return self._counts.read().where("patents > 0")

    def read_as_of(self, patents_version: int) -> DataFrame:
        """Return the positive counts as of ``patents_version``, recomputing them if not stored."""
        for commit in reversed(self._counts.history()):
            if commit.source_version == patents_version:
                return self._counts.read(commit.version).where("patents > 0")
        return self._count_all(patents_version)

    def _count_all(self, patents_version: int) -> DataFrame:
        return self._tally(_signed_patent_years(self._patents.read(patents_version), 1))

    def _tally(self, signed_years: DataFrame) -> DataFrame:
        # Join before deduplicating so that an update shuffles only the revised patents' links.
        signed_links = skew_join(self._links, signed_years, "patent_id").distinct()
        return signed_links.groupBy(_KEY).agg(F.sum("sign").alias("patents"))
