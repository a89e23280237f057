"""Parquet tables hash-bucketed by a key, so Spark can join on that key without a shuffle."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from grantbook.sources.files import SUCCESS_MARKER_OPTIONS, Location

MIN_BUCKETS = 8
BUCKET_BYTES = 4 << 30

# Spark's default limit on buckets per table.
MAX_BUCKETS = 100_000


def estimate_bucket_count(size_bytes: int) -> int:
    """Estimate a suitable bucket count for lookups, given the table's size as text."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, size_bytes // BUCKET_BYTES))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on the ``key`` columns, with each file sorted by key."""

    key: Sequence[str]
    count: int

    @property
    def number(self) -> Column:
        """The bucket id that Spark assigns to a row."""
        return pmod(F.hash(*self.key), lit(self.count))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so each bucket is in one partition, or several if a hot key skews it."""
        return (
            df.withColumn("_bucket", self.number)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path``. Each task writes a file per bucket, so rebalance by bucket first."""
        writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
        uri = Location(df.sparkSession, path).address()
        with _temporary_external_table(df.sparkSession) as table:
            writer.saveAsTable(
                table, "parquet", "overwrite", path=uri, **SUCCESS_MARKER_OPTIONS
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        only: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a bucketed table, optionally pruning the scan to the bucket ids in ``only``."""
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        with _temporary_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({key_sql}) "
                f"SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION :path",
                {"path": Location(spark, path).address()},
            )
            df = spark.table(table)
        if only is None:
            return df
        bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
        return df.where(bucket_id.isin(list(only))).select(df.columns)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket ids of the keys in ``df``."""
        return [row[0] for row in df.select(self.number).distinct().collect()]


@contextlib.contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files.

    A catalog table is the only way to give Spark bucketing metadata.
    """
    table = f"grantbook_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
