"""The link table, partitioned for lookups by patent, inventor or company."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64
from pyspark.sql.types import IntegerType

from grantbook.operators.joins import union_all
from grantbook.schemas import string_schema
from grantbook.sources.files import Location
from grantbook.sources.parquet import store_parquet

LOOKUP_COLUMNS = {
    "patent": "patent_id",
    "inventor": "inventor_id",
    "company": "company_id",
}

_SCHEMA = string_schema(
    *LOOKUP_COLUMNS.values(), "lookup_by", "bucket", bucket=IntegerType()
)


def _bucket(value: Column, buckets: int) -> Column:
    return pmod(xxhash64(value), lit(buckets)).cast("int")


class LinkStore:
    """Stores each link once per lookup key, partitioned by the hash of that key.

    A lookup scans one partition and, because files are sorted by key, only a few of its row groups.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._layout = Location(spark, f"{path}/_layout.json")

    def store(
        self, relationships: DataFrame, buckets: int, gather: bool = True
    ) -> None:
        """Overwrite the stored links. Choose ``buckets`` so that each holds a few gigabytes.

        See :func:`store_parquet` for ``gather``.
        """
        by = F.col("lookup_by")
        key = coalesce(
            *[when(by == kind, F.col(col)) for kind, col in LOOKUP_COLUMNS.items()]
        )
        # With a union, each task sorts one copy of its links; sorting all three would spill.
        copies = (
            union_all(
                relationships.withColumn("lookup_by", lit(kind))
                for kind in LOOKUP_COLUMNS
            )
            .where(key.isNotNull() | (by == "patent"))
            .withColumn("bucket", _bucket(key, buckets))
        )
        store_parquet(
            copies, self.path, ["lookup_by", "bucket"], sort_by=[key], gather=gather
        )
        self._layout.write_text(json.dumps({"buckets": buckets}))

    def lookup(self, by: str, value: str) -> DataFrame:
        """Return all links for one ``patent``, ``inventor`` or ``company``."""
        if by not in LOOKUP_COLUMNS:
            raise ValueError(
                f"Links are looked up by {', '.join(LOOKUP_COLUMNS)}, not by {by}"
            )
        bucket = self._bucket_of(lit(value))
        partition_filter = (F.col("lookup_by") == by) & (F.col("bucket") == bucket)
        predicate = partition_filter & (F.col(LOOKUP_COLUMNS[by]) == value)
        return self._copies().where(predicate).select(*LOOKUP_COLUMNS.values())

    def near(self, by: str, keys: DataFrame) -> DataFrame:
        """Return all links in the partitions that ``keys`` hash to, as candidates for a join."""
        buckets = (
            keys.select(self._bucket_of(F.col(LOOKUP_COLUMNS[by]))).distinct().collect()
        )
        predicate = (F.col("lookup_by") == by) & F.col("bucket").isin(
            [row[0] for row in buckets]
        )
        return self._copies().where(predicate).select(*LOOKUP_COLUMNS.values())

    def _bucket_of(self, value: Column) -> Column:
        return _bucket(value, json.loads(self._layout.read_text())["buckets"])

    def _copies(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
