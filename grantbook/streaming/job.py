"""Shared file source, checkpointing and startup logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantbook.cleaning.rules import filter_to_cohort, get_cleaning_rule
from grantbook.options import CleaningOptions, get_session_options
from grantbook.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from grantbook.session import (
    ROCKSDB_STATE_STORE_CONF,
    get_shuffle_partitions,
    unless_set,
)
from grantbook.sources.bucketed import MAX_BUCKETS
from grantbook.sources.files import Location
from grantbook.sources.scratch import TemporaryTables
from grantbook.sources.versioned import VersionedTable
from grantbook.tables import PatentTables


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the raw table's schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_dir
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their result and checkpoint under ``path``.

    A new instance with the same path resumes from the checkpoint. Spark replays incomplete batches
    and every job's write is idempotent, so no rows are lost or duplicated. Jobs do not use
    watermarks, because patent rows can arrive years late and must still be counted.

    On its first run, a job snapshots the data it needs from ``tables``, such as the cohort. All
    batches therefore see the same rows, and a restart does not require ``tables``. The ``options``,
    which default to those of the tables, are also persisted on the first run.
    """

    feeds: ClassVar[tuple[str, ...]]
    """Names of the raw tables that the job reads as streams, in argument order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: PatentTables | None = None,
        options: CleaningOptions | None = None,
    ):
        self.spark = spark
        self.path = path
        self._tables = tables
        self._saved_options = Location(spark, f"{path}/options.json")
        requested_options = options or (tables and tables.options)
        self.options = requested_options or get_session_options(spark)
        if self._saved_options.exists():
            self.options = CleaningOptions.from_json(self._saved_options.read_text())
            if requested_options and requested_options != self.options:
                raise ValueError(f"The job in {path} was started with {self.options}")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If it is omitted, the query
        processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        if not self._saved_options.exists():
            self._saved_options.write_text(self.options.to_json())
        with unless_set(self.spark, ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(*streams).awaitTermination()

    def _screen(self, table_name: str, stream_df: DataFrame) -> DataFrame:
        return get_cleaning_rule(table_name, self.options).screen(stream_df)

    def _initial_tables(self) -> PatentTables:
        if self._tables is None:
            raise ValueError(
                f"{type(self).__name__} needs the patent tables when it first runs"
            )
        return self._tables

    @property
    def _buckets(self) -> int:
        return min(get_shuffle_partitions(self.spark), MAX_BUCKETS)

    def _keyed_table(self, name: str, schema: str, key: str) -> VersionedTable:
        """Return a job table bucketed by ``key``, so that per-batch lookups avoid a full scan."""
        path = f"{self.path}/{name}"
        return VersionedTable(self.spark, path, schema, [key], buckets=self._buckets)

    def _locations(self) -> DataFrame:
        snapshot = VersionedTable(
            self.spark, f"{self.path}/locations", CLEAN_SCHEMAS["locations"]
        )
        if not snapshot.latest():
            snapshot.replace(self._initial_tables()["locations"])
        return snapshot.read()


class CohortJob(StreamJob):
    """Base class for jobs that process each batch's cohort rows. Cost scales with batch size."""

    @abstractmethod
    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Return the stream to process, with a ``patent_id`` column, before cohort filtering."""

    @abstractmethod
    def absorb(
        self, batch_df: DataFrame, batch_id: int, staging: TemporaryTables
    ) -> None:
        """Merge a batch's cohort rows into the result. Must be idempotent to handle replays."""

    @cached_property
    def cohort(self) -> VersionedTable:
        """The job's snapshot of the cohort."""
        return self._keyed_table("cohort", "patent_id STRING", "patent_id")

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        if not self.cohort.latest():
            self.cohort.replace(self._initial_tables().cohort)
        return self.arrivals(*streams).writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with TemporaryTables(self.spark) as staging:
            # Re-read the batch in the job's session, because the streaming session disables AQE.
            batch_df.write.parquet(path := staging.path("batch"))
            df = self.spark.read.schema(batch_df.schema).parquet(path)
            self.absorb(filter_to_cohort(df, self.cohort.lookup(df)), batch_id, staging)
