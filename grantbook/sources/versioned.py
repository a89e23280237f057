"""A versioned Parquet table with atomic commits and immutable data files.

Each commit writes a new directory and becomes visible only once its numbered entry is in the commit
log, so a job that fails partway leaves the table unchanged. A commit holds either a full snapshot
or only the new rows for changed keys, which keeps small writes cheap. Each log entry lists all
commits that make up its version, so readers and writers never need to replay the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from grantbook.operators.joins import semi_join, anti_join, skew_join, union_all
from grantbook.sources.bucketed import BucketSpec
from grantbook.sources.commit_log import CommitLog
from grantbook.sources.files import Location

# Commit kinds: a full snapshot, one change set, or all changes since the last snapshot compacted.
SNAPSHOT = "snapshot"
CHANGES = "changes"
MERGED_CHANGES = "merged"


class Commit(NamedTuple):
    """Metadata for one commit, including its data ``folder`` and number of ``buckets``, if any.

    ``source_version`` records the writer's progress through its input. It is committed atomically
    with the data, so an incremental job can tell what it has already applied.
    """

    version: int
    kind: str
    source_version: int
    folder: str
    buckets: int | None


class VersionedTable:
    """A table that supports a single writer and any number of concurrent readers.

    If ``buckets`` is set, commits are hash-bucketed by key, and :meth:`lookup` reads only the
    matching buckets without shuffling them. The bucket layout is fixed by the first commit.

    To limit read amplification, every ``max_change_sets`` upserts are compacted into one change
    set, or into a new snapshot once they reach the size of the old one. Older directories are kept
    for time travel with :meth:`read` until you delete those listed by :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        max_change_sets: int = 16,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.max_change_sets = max_change_sets
        self._buckets = buckets
        self._log = CommitLog(spark, f"{path}/_log")

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or None if there are no commits."""
        return next(reversed(self._in_effect()), None)

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return [
            self._entry(version)[-1] for version in range(1, self._log.latest() + 1)
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). A table with no commits is empty."""
        snapshots, change_sets = _split_snapshot_and_changes(self._in_effect(version))
        snapshot_df = self._scan(*snapshots)
        if not change_sets:
            return snapshot_df
        return self._overlay(snapshot_df, self._newest(change_sets, self._scan))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but only for keys in ``keys_df``, which is read more than once."""
        commits = self._in_effect(version)
        if not commits or not commits[-1].buckets:
            return self._newest(
                commits, lambda c: semi_join(self._scan(c), keys_df, *self.key)
            )
        spec = BucketSpec(self.key, commits[-1].buckets)
        bucket_ids = spec.touched_by(keys_df)
        distinct_keys_df = (
            keys_df.select(self.key).distinct().repartition(spec.count, *self.key)
        )

        def scan_matching_rows(commit: Commit) -> DataFrame:
            df = spec.read(
                self.spark, self._folder(commit), self.schema.toDDL(), bucket_ids
            )
            return df.join(distinct_keys_df, self.key, "left_semi").select(df.columns)

        return self._newest(commits, scan_matching_rows)

    def replace(self, df: DataFrame, source_version: int = 0) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._commit(df, SNAPSHOT, source_version, builds_on=[])

    def upsert(self, df: DataFrame, source_version: int = 0) -> None:
        """Upsert ``df``, replacing all existing rows for each of its keys. Keys must be non-null."""
        snapshots, change_sets = _split_snapshot_and_changes(self._in_effect())
        df = df.to(self.schema)
        if len(change_sets) < self.max_change_sets:
            self._commit(df, CHANGES, source_version, snapshots + change_sets)
        elif self._size(change_sets) < self._size(snapshots):
            compacted_df = self._overlay(self._newest(change_sets, self._scan), df)
            self._commit(compacted_df, MERGED_CHANGES, source_version, snapshots)
        else:
            self.replace(self._overlay(self.read(), df), source_version)

    def superseded(self) -> list[str]:
        """Return the directories that are only needed to read past versions."""
        active_commits = self._in_effect()
        return [
            self._folder(commit)
            for commit in self.history()
            if commit not in active_commits
        ]

    def _entry(self, version: int) -> list[Commit]:
        return [Commit(**fields) for fields in self._log.read(version) or []]

    def _in_effect(self, version: int | None = None) -> list[Commit]:
        latest_version = self._log.latest()
        return self._entry(
            latest_version if version is None else min(version, latest_version)
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(
            Location(self.spark, self._folder(commit)).total_size()
            for commit in commits
        )

    def _scan(self, *commits: Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, commits))

    def _newest(
        self, commits: Sequence[Commit], scan: Callable[[Commit], DataFrame]
    ) -> DataFrame:
        """Return each key's scanned rows from the latest commit that contains the key."""
        if len(commits) <= 1:
            return scan(commits[0]) if commits else self._scan()
        df = union_all(scan(c).withColumn("_version", lit(c.version)) for c in commits)
        max_versions_df = df.groupBy(self.key).agg(F.max("_version").alias("_version"))
        return skew_join(
            df, max_versions_df, [*self.key, "_version"], "left_semi"
        ).drop("_version")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return anti_join(base_df, updates_df, *self.key).unionByName(updates_df)

    def _commit(
        self, df: DataFrame, kind: str, source_version: int, builds_on: Sequence[Commit]
    ) -> None:
        parent, df = self.latest(), df.to(self.schema)
        version, buckets = (
            (parent.version + 1, parent.buckets) if parent else (1, self._buckets)
        )
        # The random suffix avoids overwriting files left by an incomplete commit of this version.
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        commit = Commit(version, kind, source_version, folder, buckets)
        if buckets:
            spec = BucketSpec(self.key, buckets)
            spec.write(spec.gathered(df), self._folder(commit))
        else:
            df.write.parquet(self._folder(commit))
        self._log.append([c._asdict() for c in (*builds_on, commit)])


def _split_snapshot_and_changes(
    commits: Sequence[Commit],
) -> tuple[list[Commit], list[Commit]]:
    """Split commits into the base snapshot, if any, and the subsequent change sets."""
    snapshots = [commit for commit in commits if commit.kind == SNAPSHOT]
    return snapshots, list(commits[len(snapshots) :])
