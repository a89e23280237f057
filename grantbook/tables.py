"""Unified access to the clean tables and the derived DataFrames that most analyses use."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct

from grantbook.cleaning.relationships import build_relationships
from grantbook.cleaning.rules import get_cohort_ids, filter_to_cohort, get_cleaning_rule
from grantbook.functions.dates import calendar_date, leading_year
from grantbook.operators.joins import skew_join
from grantbook.options import CleaningOptions, get_session_options
from grantbook.session import enable_skew_join_optimization
from grantbook.sources.raw import RawFolder
from grantbook.sources.warehouse import Warehouse

ENTITY_ID_COLUMNS = {"inventors": "inventor_id", "companies": "assignee_id"}


class PatentTables(ABC):
    """Lazy access to the clean tables by name, as in ``tables["inventors"]``."""

    options: CleaningOptions
    """The cleaning options applied to the tables."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return a clean table with its declared schema."""

    def of_all_years(self) -> PatentTables | None:
        """Return the tables without the grant year filter, or None if that data is unavailable."""
        return None

    def unscoped(self, name: str) -> DataFrame:
        """Return a table that may contain duplicates and rows for patents outside the cohort.

        This avoids redundant work when the caller joins to the cohort and deduplicates anyway.
        """
        return self[name]

    def identified(self, name: str) -> DataFrame:
        """Return :meth:`unscoped` ``inventors`` or ``companies`` rows with a non-null entity ID."""
        return self.unscoped(name).where(isnotnull(ENTITY_ID_COLUMNS[name]))

    def scoped(self, df: DataFrame) -> DataFrame:
        """Filter rows from :meth:`unscoped` to the cohort."""
        return df

    def with_repeats(self, name: str) -> DataFrame:
        """Return a table that may contain duplicates, which is cheaper for distinct counts."""
        return self[name]

    @cached_property
    def identified_patents(self) -> DataFrame:
        """Patent rows with a non-null ``patent_id``. IDs are not necessarily unique."""
        return self["patents"].where("patent_id IS NOT NULL")

    @cached_property
    def cohort(self) -> DataFrame:
        """The distinct ``patent_id`` values in the cohort."""
        return get_cohort_ids(self["patents"])

    @cached_property
    def patent_years(self) -> DataFrame:
        """The earliest ``year`` for each ``patent_id``."""
        return self.identified_patents.groupBy("patent_id").agg(
            F.min("year").alias("year")
        )

    @cached_property
    def grants(self) -> DataFrame:
        """One row per ``patent_id``, with ``patent_type``, ``year`` and parsed ``grant_date``.

        Deduplication keeps the first row ordered by date string, then by type with nulls last.
        """
        earliest = F.min(struct("patent_date", isnull("patent_type"), "patent_type"))
        return self.identified_patents.groupBy("patent_id").agg(
            earliest["patent_type"].alias("patent_type"),
            leading_year(earliest["patent_date"]).alias("year"),
            calendar_date(earliest["patent_date"]).alias("grant_date"),
        )

    @cached_property
    def inventor_links(self) -> DataFrame:
        """The distinct pairs of ``patent_id`` and non-null ``inventor_id``."""
        return self._links("inventors")

    @cached_property
    def company_links(self) -> DataFrame:
        """The distinct pairs of ``patent_id`` and non-null ``assignee_id``."""
        return self._links("companies")

    @cached_property
    def country_links(self) -> DataFrame:
        """The distinct pairs of ``patent_id`` and inventor ``country``."""
        return self.located_mentions.select("patent_id", "country").distinct()

    @cached_property
    def located_mentions(self) -> DataFrame:
        """Inventor rows joined to each ``country`` of their location. May contain duplicates."""
        return self.scoped(self.with_country(self.unscoped("inventors")))

    def with_country(self, mentions_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to locations, giving one row per mention and country.

        A ``left`` join keeps mentions with no matching location.
        """
        return mentions_df.join(self["locations"], "location_id", how)

    def with_year(self, df: DataFrame) -> DataFrame:
        """Filter rows to cohort patents and add each patent's ``year``."""
        return skew_join(df, self.patent_years, "patent_id")

    def dated_links(self, name: str) -> DataFrame:
        """Return distinct (``patent_id``, ``year``, entity ID) rows for inventors or companies."""
        with_year_df = self.with_year(self.identified(name))
        return with_year_df.select(
            "patent_id", "year", ENTITY_ID_COLUMNS[name]
        ).distinct()

    def _links(self, name: str) -> DataFrame:
        return (
            self.scoped(self.identified(name))
            .select("patent_id", ENTITY_ID_COLUMNS[name])
            .distinct()
        )


class CleanedTables(PatentTables):
    """Clean tables computed on the fly from a directory of raw tables."""

    def __init__(self, raw: RawFolder, options: CleaningOptions | None = None):
        enable_skew_join_optimization(raw.spark)
        self.raw = raw
        self.options = options or get_session_options(raw.spark)
        self.rule = cache(lambda name: get_cleaning_rule(name, self.options))
        self._screened = cache(self._screen)

    def __getitem__(self, name: str) -> DataFrame:
        if name == "relationships":
            return build_relationships(self["inventors"], self["companies"])
        return self.rule(name).deduplicate(self.with_repeats(name))

    def of_all_years(self) -> PatentTables:
        return CleanedTables(self.raw, replace(self.options, min_grant_year=0))

    def unscoped(self, name: str) -> DataFrame:
        return self._screened(name)

    def scoped(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self.cohort, "patent_id")

    def with_repeats(self, name: str) -> DataFrame:
        """Return exactly the raw rows that pass the table's filters, before deduplication."""
        df = self._screened(name)
        return filter_to_cohort(df, self.cohort) if self.rule(name).cohort_only else df

    def _screen(self, name: str) -> DataFrame:
        rule = self.rule(name)
        return rule.screen(self.raw.read(rule.source, rule.needs))


class StoredTables(PatentTables):
    """Clean tables read from a previously loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        enable_skew_join_optimization(warehouse.spark)
        self.warehouse = warehouse
        self.options = warehouse.stamp_of("patents").options or get_session_options(
            warehouse.spark
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.read(name)


def open_tables(
    spark: SparkSession, data_dir: str, options: CleaningOptions | None = None
) -> PatentTables:
    """Open the clean tables from a directory containing either warehouse tables or raw tables.

    Raw tables are cleaned with ``options``, which default to the session's options.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has("patents"):
        return StoredTables(warehouse)
    return CleanedTables(RawFolder(spark, data_dir), options)
