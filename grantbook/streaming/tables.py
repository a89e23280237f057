"""Streaming jobs that maintain the ingested patents, revised patents and link tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from grantbook.cleaning.relationships import full_outer_join_on_patent_id
from grantbook.operators.joins import union_all
from grantbook.revisions.store import RevisedPatents
from grantbook.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from grantbook.sources import shards
from grantbook.sources.scratch import TemporaryTables
from grantbook.sources.versioned import VersionedTable
from grantbook.streaming.job import CohortJob, StreamJob


class PatentFileIngest(StreamJob):
    """Appends clean records from incoming shards to a table and quarantines rejected shards.

    Both outputs go to separate partitions of one Parquet sink, so they are committed atomically.
    """

    feeds = ("patent_files",)

    def writer(self, patent_files: DataFrame) -> DataStreamWriter:
        records_df = shards.scan_files(patent_files, self.options.missing_spellings)
        clean_df = self._screen("patents", records_df).withColumn("status", lit("ok"))
        output_df = union_all([clean_df, shards.refused_files(patent_files)])
        sink = output_df.writeStream.format("parquet").partitionBy("status")
        return sink.option("path", f"{self.path}/result")

    def read(self) -> DataFrame:
        clean_df = self._outcomes().where("status = 'ok'")
        return clean_df.select("file_id", "record_no", *CLEAN_SCHEMAS["patents"].names)

    def refused(self) -> DataFrame:
        """Return rejected shards with their original text, ``status`` and ``missing_columns``."""
        rejected_df = self._outcomes().where("status != 'ok'")
        return rejected_df.select(
            *RAW_SCHEMAS["patent_files"].names, "status", "missing_columns"
        )

    def _outcomes(self) -> DataFrame:
        schema = (
            f"{RAW_SCHEMAS['patent_files'].toDDL()}, {CLEAN_SCHEMAS['patents'].toDDL()}, "
            "record_no BIGINT, missing_columns STRING, status STRING"
        )
        return self.spark.read.schema(schema).parquet(f"{self.path}/result")


class RevisionApplier(StreamJob):
    """Performs an initial load of the clean patents, then merges in each batch of revisions."""

    feeds = ("patent_revisions",)

    @cached_property
    def patents(self) -> RevisedPatents:
        """The stored patents table, which also holds quarantined invalid revisions."""
        return RevisedPatents(
            self.spark, f"{self.path}/result", self.options, self._buckets
        )

    def writer(self, patent_revisions: DataFrame) -> DataStreamWriter:
        if not self.patents.version:
            self.patents.load(self._initial_tables()["patents"])
        return patent_revisions.writeStream.foreachBatch(
            lambda df, _: self.patents.merge(df)
        )

    def read(self) -> DataFrame:
        return self.patents.read()


class RelationshipLinker(CohortJob):
    """Maintains the inventor-company link table from the inventor and assignee streams.

    Either side of the join may arrive first, and the other arbitrarily late. Each batch recomputes
    the links for its patents, replacing null-padded rows from earlier outer joins. The ``staffed``
    and ``owned`` flags distinguish outer-join nulls from IDs that are null in the source.
    """

    feeds = ("raw_inventors", "raw_assignees")

    @cached_property
    def links(self) -> VersionedTable:
        """The stored link table, including the ``staffed`` and ``owned`` flags."""
        schema = (
            f"{CLEAN_SCHEMAS['relationships'].toDDL()}, staffed BOOLEAN, owned BOOLEAN"
        )
        return self._keyed_table("result", schema, "patent_id")

    def arrivals(self, raw_inventors: DataFrame, raw_assignees: DataFrame) -> DataFrame:
        inventors_df = self._screen("inventors", raw_inventors)
        companies_df = self._screen("companies", raw_assignees)
        return union_all(
            [
                inventors_df.selectExpr("patent_id", "inventor_id", "TRUE AS staffed"),
                companies_df.selectExpr(
                    "patent_id", "assignee_id AS company_id", "TRUE AS owned"
                ),
            ]
        )

    def read(self) -> DataFrame:
        return self.links.read().select(CLEAN_SCHEMAS["relationships"].names)

    def absorb(
        self, batch_df: DataFrame, batch_id: int, staging: TemporaryTables
    ) -> None:
        batch_df = staging.write(batch_df)
        union_df = staging.write(self.links.lookup(batch_df).unionByName(batch_df))
        links_df = full_outer_join_on_patent_id(
            union_df.where("staffed")
            .select("patent_id", "inventor_id", "staffed")
            .distinct(),
            union_df.where("owned")
            .select("patent_id", "company_id", "owned")
            .distinct(),
        )
        self.links.upsert(links_df, batch_id)
