"""The versioned patents table that revisions are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, struct, when

from grantbook.cleaning.rules import get_cleaning_rule
from grantbook.operators.joins import anti_join, union_all
from grantbook.options import DEFAULT_OPTIONS, CleaningOptions
from grantbook.revisions.feed import (
    PATENT_FIELDS,
    REVISION_ORDER,
    get_latest_revisions,
    get_invalid_revisions,
    get_valid_revisions,
)
from grantbook.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from grantbook.session import run_concurrently
from grantbook.sources.scratch import temporary_copy
from grantbook.sources.versioned import VersionedTable

_REVISION_COLUMNS = "revision_id BIGINT, revised_at TIMESTAMP_NTZ, removed BOOLEAN"


class RevisedPatents:
    """Clean patents plus the revisions merged so far.

    A merge upserts only the revised patents, in one atomic commit. A patent that was withdrawn or
    redated out of the cohort keeps a tombstone with that revision's timestamp, so a late-arriving
    older revision cannot restore it. Merges are therefore idempotent, and the result does not
    depend on how the revisions are batched or ordered. With ``buckets``, a merge reads only the
    buckets that contain its patents, which suits frequent small merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: CleaningOptions = DEFAULT_OPTIONS,
        buckets: int | None = None,
    ):
        self.options = options
        patents_schema = f"{CLEAN_SCHEMAS['patents'].toDDL()}, {_REVISION_COLUMNS}"
        invalid_schema = f"{RAW_SCHEMAS['patent_revisions'].toDDL()}, reason STRING"
        self._patents = VersionedTable(
            spark, f"{path}/rows", patents_schema, ["patent_id"], buckets=buckets
        )
        self._unusable = VersionedTable(
            spark, f"{path}/unusable", invalid_schema, ["revision_id"]
        )

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        latest = self._patents.latest()
        return latest.version if latest else 0

    @property
    def loaded_version(self) -> int:
        """The version of the last full load, which later merges record as their source version."""
        latest = self._patents.latest()
        return (latest.source_version or latest.version) if latest else 0

    def load(self, patents: DataFrame) -> None:
        """Overwrite the table with clean, unrevised patents."""
        defaults = {
            "revision_id": lit(None),
            "revised_at": lit(None),
            "removed": lit(False),
        }
        self._patents.replace(patents.withColumns(defaults))

    def merge(self, feed: DataFrame) -> None:
        """Apply each patent's latest valid revision unless a newer one is already applied."""
        null_markers = self.options.missing_spellings
        commits = {
            "patents": lambda: self._apply(feed),
            "unusable": lambda: self._unusable.upsert(
                get_invalid_revisions(feed, null_markers)
            ),
        }
        run_concurrently(self._patents.spark, lambda name: commits[name](), commits)

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the patents as of ``version`` (default: latest), with their ``revision_id``, if any.

        ``only`` restricts the result to the ``patent_id`` values in another DataFrame.
        """
        df = (
            self._patents.read(version)
            if only is None
            else self._patents.lookup(only, version)
        )
        return df.where(~col("removed")).drop("revised_at", "removed")

    def revised_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return each ``patent_id`` changed or removed by a merge after ``version``."""
        return (
            self._applied(end_version)
            .subtract(self._applied(version))
            .select("patent_id")
        )

    def unusable(self) -> DataFrame:
        """Return the quarantined revisions with their rejection ``reason``."""
        return self._unusable.read()

    def _applied(self, version: int | None) -> DataFrame:
        return _applied_revisions(self._patents.read(version))

    def _apply(self, feed: DataFrame) -> None:
        with temporary_copy(_latest_patent_states(feed, self.options)) as states:
            applied = _applied_revisions(self._patents.lookup(states))
            is_newer = isnull("applied") | (struct(*REVISION_ORDER) > col("applied"))
            changes = states.join(applied, "patent_id", "left").where(is_newer)
            self._patents.upsert(changes, self.loaded_version)


def _applied_revisions(snapshot: DataFrame) -> DataFrame:
    revised = snapshot.where("revision_id IS NOT NULL")
    return revised.select("patent_id", struct(*REVISION_ORDER).alias("applied"))


def _latest_patent_states(feed: DataFrame, options: CleaningOptions) -> DataFrame:
    """Return each patent's state after its latest valid revision, with a ``removed`` flag."""
    rule = get_cleaning_rule("patents", options)
    latest = get_latest_revisions(get_valid_revisions(feed, options.missing_spellings))
    # A withdrawal has no date, so it fails the year filter just as a redated patent does.
    return rule.prepare(latest).withColumn("removed", ~rule.keep.eqNullSafe(True))


def with_revisions(
    patents: DataFrame, feed: DataFrame, options: CleaningOptions
) -> DataFrame:
    """Return the result of one :class:`RevisedPatents` load and merge, without persisting it."""
    states = _latest_patent_states(feed, options)
    active = states.where("NOT removed").select(*patents.columns, "revision_id")
    return union_all([anti_join(patents, states, "patent_id"), active])


def diff_patents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids that were ``added``, ``removed`` or ``changed`` between two patent tables.

    Each id's rows are compared as a multiset, so dropping one of two duplicates is a change.
    """
    columns = ["patent_id", *PATENT_FIELDS, "year"]
    combined = before.select(*columns, lit(False).alias("is_new")).unionByName(
        after.select(*columns, lit(True).alias("is_new"))
    )
    old, new = col("old"), col("new")
    kind = (
        when(F.sum(old) == 0, "added")
        .when(F.sum(new) == 0, "removed")
        .otherwise("changed")
    )
    return (
        combined.where("patent_id IS NOT NULL")
        .groupBy(columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("patent_id")
        .agg(
            when(bool_or(old != new), kind).alias("change_kind"),
            F.sum(old).alias("rows_before"),
            F.sum(new).alias("rows_after"),
            F.min(when(old > 0, col("year"))).alias("year_before"),
            F.min(when(new > 0, col("year"))).alias("year_after"),
        )
        .where("change_kind IS NOT NULL")
    )
