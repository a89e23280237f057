"""Scratch space on storage shared by all executors.

Each application gets its own directory under ``spark.checkpoint.dir``. It survives executor loss
and is deleted when the application exits.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from grantbook.operators.observe import CountedRows
from grantbook.session import unless_set
from grantbook.sources.files import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# A job's shuffle files are not read again once its output is written, so clean them up without
# waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_dirs: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
    )


def _get_scratch_dir(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _scratch_dirs:
        _scratch_dirs[cache_key] = TemporaryFolder(spark, get_shared_folder(spark)).path
    return _scratch_dirs[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{_get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``out_dir``, defaulting to scratch space."""
    return f"{out_dir or scratch_path(spark, 'output')}/{name}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame that reads them back.

    Use it to truncate lineage or before reusing a result. Unlike a cache, the copy survives
    executor loss and gives Spark accurate size statistics for planning the next join.
    """
    return _write_and_reread(rows, scratch_path(rows.sparkSession, label))


def materialize_counted(rows: DataFrame, label: str = "rows") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    counted = CountedRows(rows)
    return materialize(counted.rows, label), counted.count()


class TemporaryTables:
    """Materialized tables scoped to a ``with`` block, for short-lived intermediate results."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, _get_scratch_dir(spark))

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def path(self, label: str) -> str:
        """Return a unique path that is deleted when the block exits."""
        return f"{self._folder.path}/{label}-{uuid.uuid4().hex[:12]}"

    def write(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Like :func:`materialize`, but scoped to this block."""
        return _write_and_reread(rows, self.path(label))

    def write_counted(
        self, rows: DataFrame, label: str = "rows"
    ) -> tuple[DataFrame, int]:
        """Like :func:`materialize_counted`, but scoped to this block."""
        counted = CountedRows(rows)
        return self.write(counted.rows, label), counted.count()

    def remove(self) -> None:
        """Delete all the temporary tables immediately."""
        self._folder.remove()


class IterationCheckpoint:
    """Checkpoints iteration state within a ``with`` block, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._held = contextlib.ExitStack()

    def __enter__(self) -> IterationCheckpoint:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which ``rows`` may read."""
        with self._held.pop_all():
            return self._held.enter_context(temporary_copy(rows))

    def write_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`write`, but also return the row count observed during the write."""
        with self._held.pop_all():
            return self._held.enter_context(
                TemporaryTables(rows.sparkSession)
            ).write_counted(rows)


@contextlib.contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block, for continuously running jobs."""
    with TemporaryTables(rows.sparkSession) as tables:
        yield tables.write(rows)


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
