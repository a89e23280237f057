"""Storage for the clean tables, with one Parquet directory per table name.

A full load overwrites the tables. Between loads, individual patents can be *amended*: their rows
for all tables are stored separately and override the loaded rows at read time (merge-on-read).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from grantbook.operators.joins import anti_join, union_all
from grantbook.schemas import CLEAN_SCHEMAS, OPTIONAL_TABLES
from grantbook.sources.bucketed import MIN_BUCKETS, BucketSpec
from grantbook.sources.files import InputError, Location, require_complete
from grantbook.sources.link_store import LOOKUP_COLUMNS, LinkStore
from grantbook.sources.parquet import store_parquet
from grantbook.sources.stamps import RunMetadata, RunMetadataFolder
from grantbook.sources.versioned import VersionedTable

PARTITION_COLUMNS = {"patents": ("year",)}
BUCKET_COLUMNS = {"inventors": ("location_id",)}

# Copy of the link table optimized for lookups by each of its three ID columns.
LINK_LOOKUP = "link_lookup"

PATENT_TABLES = tuple(
    name for name in CLEAN_SCHEMAS if "patent_id" in CLEAN_SCHEMAS[name].names
)

_ALL_FIELDS = {
    field.name: field for name in PATENT_TABLES for field in CLEAN_SCHEMAS[name]
}
_AMENDMENT_SCHEMA = StructType(list(_ALL_FIELDS.values())).add("table_name", "string")


class Warehouse(RunMetadataFolder):
    """A directory of stored tables that any Spark session can open without a metastore."""

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and is not stale output from an earlier load."""
        exists = Location(self.spark, self.table_path(name)).exists()
        return exists and (
            name not in (*OPTIONAL_TABLES, LINK_LOOKUP) or self.is_current(name)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        metadata: RunMetadata | None = None,
        buckets: int = MIN_BUCKETS,
        shuffle: bool = True,
    ) -> None:
        """Create or overwrite the table using its declared schema, partitioning and bucketing.

        If ``shuffle`` is false, rows are not repartitioned, so each task writes a file per bucket.
        """
        df = df.to(CLEAN_SCHEMAS[name])
        path = self.table_path(name)
        if name in BUCKET_COLUMNS:
            spec = BucketSpec(BUCKET_COLUMNS[name], buckets)
            spec.write(spec.gathered(df) if shuffle else df, path)
            self._layout_file(name).write_text(json.dumps({"buckets": buckets}))
        else:
            store_parquet(df, path, PARTITION_COLUMNS.get(name, ()))
        if name == "patents" or name in OPTIONAL_TABLES:
            self.put_stamp(name, metadata)

    def write_link_lookup(
        self,
        links_df: DataFrame,
        metadata: RunMetadata | None = None,
        buckets: int = MIN_BUCKETS,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the link lookup table used by :meth:`links_of`."""
        LinkStore(self.spark, self.table_path(LINK_LOOKUP)).store(
            links_df, buckets, shuffle
        )
        self.put_stamp(LINK_LOOKUP, metadata)

    def read(self, name: str) -> DataFrame:
        """Read a table with amendments applied. Raise if it is missing, stale or incomplete."""
        base_df = self.spark.read.schema(CLEAN_SCHEMAS[name]).parquet(
            self._complete_path(name)
        )
        return self._amended(name, base_df)

    def amend(
        self, ids_df: DataFrame, tables: Mapping[str, DataFrame], offset: int
    ) -> None:
        """Atomically replace all rows for the patent IDs in ``ids_df`` with those in ``tables``.

        ``offset`` records the caller's progress and is returned by :meth:`amended_up_to`.
        """
        dfs = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]
        self._amendments().upsert(
            union_all([self._amendments().read(0), ids_df, *dfs]), offset
        )

    def amended_up_to(self) -> int:
        """Return the offset of the latest amendment since the last load, or 0 if there is none."""
        latest_commit = self._amendments().latest()
        return latest_commit.source_version if latest_commit else 0

    def amendment_folder(self) -> str:
        """Return the current load's amendment directory, which later loads ignore."""
        return f"{self.path}/amendments/run-{self.stamp_of('patents').run}"

    def links_of(self, entity_type: str, entity_id: str) -> DataFrame:
        """Return all links for a ``patent``, ``inventor`` or ``company``, reading one directory."""
        links_df = self._amended(
            "relationships", self._link_store().lookup(entity_type, entity_id)
        )
        return links_df.where(col(LOOKUP_COLUMNS[entity_type]) == entity_id)

    def inventors_at(self, location_id: str) -> DataFrame:
        """Return a location's inventor rows, joined to each linked ``company_id``.

        Reads only the location's bucket and the link directories that contain its patents.
        """
        path = self._complete_path("inventors")
        schema = CLEAN_SCHEMAS["inventors"].toDDL()
        num_buckets = json.loads(self._layout_file("inventors").read_text())["buckets"]
        spec = BucketSpec(BUCKET_COLUMNS["inventors"], num_buckets)
        key_df = self.spark.sql(
            "SELECT string(:id) AS location_id", {"id": location_id}
        )
        bucket_df = spec.read(self.spark, path, schema, spec.touched_by(key_df))
        df = self._amended("inventors", bucket_df).where(
            col("location_id") == location_id
        )
        links_df = self._amended("relationships", self._link_store().near("patent", df))
        links_df = links_df.toDF("patent", "inventor", "company_id")
        return df.join(
            links_df, expr("patent_id = patent AND inventor_id <=> inventor")
        ).select("location_id", "patent_id", "inventor_id", "name", "company_id")

    def patents_of_year(self, year: int) -> DataFrame:
        """Return the patents granted in ``year``, reading only that year's partition."""
        patents_df = self.read("patents")
        return patents_df.where(patents_df.year == year)

    def register_views(self) -> None:
        """Register each stored table as a temporary view with the same name."""
        for name in CLEAN_SCHEMAS:
            if self.has(name):
                self.read(name).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)

    def register_in_catalog(self, database: str) -> None:
        """Register the stored tables as external tables in ``database``.

        Stale tables are dropped from the catalog, but their files are kept. Raises ``ValueError``
        if the tables have been amended, because the catalog would only expose the loaded rows.
        """
        if self._amendments().latest():
            raise ValueError(
                f"The tables in {self.path} have been updated since they were loaded"
            )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for name in CLEAN_SCHEMAS:
            table = f"{database}.{name}"
            is_registered = self.spark.catalog.tableExists(table)
            if not self.has(name):
                if is_registered and self._is_declaration_of(name, table):
                    self.spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
                continue
            if not is_registered:
                self._declare(name, table)
            elif not self._is_declaration_of(name, table):
                raise ValueError(
                    f"The catalog already has {table}, and it is not from {self.path}"
                )
            if name in PARTITION_COLUMNS:
                self.spark.sql(
                    "REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", {"table": table}
                )
            self.spark.catalog.refreshTable(table)

    def _complete_path(self, name: str) -> str:
        if not self.has(name):
            raise InputError(f"Table {name} is not stored in {self.path}")
        require_complete(self.spark, self.table_path(name))
        return self.table_path(name)

    def _layout_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.table_path(name)}/_layout.json")

    def _link_store(self) -> LinkStore:
        return LinkStore(self.spark, self._complete_path(LINK_LOOKUP))

    def _amendments(self) -> VersionedTable:
        path = f"{self.amendment_folder()}/rows"
        return VersionedTable(self.spark, path, _AMENDMENT_SCHEMA, ["patent_id"])

    def _amended(self, name: str, base_df: DataFrame) -> DataFrame:
        amendments = self._amendments()
        if name not in PATENT_TABLES or not amendments.latest():
            return base_df
        # Each amended patent has a marker row with a null table_name, even if it has no other rows.
        df = amendments.read()
        unchanged_df = anti_join(base_df, df.where("table_name IS NULL"), "patent_id")
        return unchanged_df.unionByName(
            df.where(col("table_name") == name).select(base_df.columns)
        )

    def _declare(self, name: str, table: str) -> None:
        partition_cols = ", ".join(PARTITION_COLUMNS.get(name, ()))
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({CLEAN_SCHEMAS[name].toDDL()}) USING parquet "
            f"{f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION :path",
            {"table": table, "path": self.table_path(name)},
        )

    def _is_declaration_of(self, name: str, table: str) -> bool:
        info_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        )
        table_info = json.loads(info_df.first()[0])
        if table_info.get("type") != "EXTERNAL":
            return False
        expected_location = Location(self.spark, self.table_path(name)).address()
        return (
            Location(self.spark, table_info["location"]).address() == expected_location
        )
