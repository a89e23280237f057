"""Per-table cleaning rules: filters, derived columns and deduplication keys.

The batch jobs, streaming jobs and audits share these rules, so the dropped rows reported by an
audit always match what cleaning drops.

The *cohort* is the set of non-null IDs of the cleaned patents. IDs are compared as exact strings,
and a null ID never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, min_by, when

from grantbook.functions.dates import leading_year
from grantbook.functions.missing import null_if_missing, nullify_missing_values
from grantbook.functions.text import full_name
from grantbook.operators.joins import skew_join
from grantbook.options import CleaningOptions
from grantbook.schemas import CLEAN_SCHEMAS


@dataclass(frozen=True)
class CleaningRule:
    """Defines how a raw table is transformed into a clean table.

    Attributes:
        table: Target table, whose declared schema determines the output columns.
        source: Raw source table.
        needs: Required raw columns; all others are ignored.
        missing_spellings: Missing-value markers, replaced with null before any other step.
        derived: Output columns that are computed or renamed.
        composed: Derived string columns that are set to null if they equal a missing-value marker.
        keep: Predicate that rows must satisfy; ``drop_reason`` labels the rows that fail it.
        scan_filter: A looser form of ``keep`` on raw values, for Parquet predicate pushdown.
        cohort_only: Whether rows must belong to a cohort patent.
        unique_by: Output columns to deduplicate on; leave empty to keep duplicates.
        first_by: Raw ordering column; the row with the lowest value is kept per ``unique_by`` key.
    """

    table: str
    source: str
    needs: Sequence[str]
    missing_spellings: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)
    composed: Sequence[str] = ()
    keep: Column = field(default_factory=lambda: lit(True))
    drop_reason: Column = field(default_factory=lambda: lit(None).cast("string"))
    scan_filter: Column = field(default_factory=lambda: lit(True))
    cohort_only: bool = True
    unique_by: Sequence[str] = ()
    first_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names of the clean table."""
        return CLEAN_SCHEMAS[self.table].names

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Replace missing-value markers with null and add derived columns, keeping all rows."""
        df = nullify_missing_values(raw_df, self.missing_spellings).withColumns(
            dict(self.derived)
        )
        for name in self.composed:
            df = df.withColumn(name, null_if_missing(name, self.missing_spellings))
        return df

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Prepare raw rows and apply the table's predicate, without filtering to the cohort."""
        return self.prepare(raw_df.where(self.scan_filter)).where(self.keep)

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Select the output columns of prepared rows, deduplicating on ``unique_by`` if set."""
        if not self.unique_by:
            return df.select(self.columns)
        if self.first_by is None:
            return df.select(self.columns).distinct()
        value_columns = [name for name in self.columns if name not in self.unique_by]
        agg_exprs = [min_by(name, self.first_by).alias(name) for name in value_columns]
        return df.groupBy(*self.unique_by).agg(*agg_exprs).select(self.columns)


def get_cohort_ids(patents_df: DataFrame) -> DataFrame:
    """Return the distinct non-null IDs of the cleaned patents."""
    return patents_df.select("patent_id").where("patent_id IS NOT NULL").distinct()


def filter_to_cohort(df: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Return the rows whose ``patent_id`` is in the cohort."""
    return skew_join(df, cohort_df, "patent_id", "left_semi")


def _year_rejection_reason(year: Column) -> Column:
    return when(year.isNull(), "unreadable_year").otherwise("early_year")


def patent_rule(options: CleaningOptions) -> CleaningRule:
    """Derive the grant year and filter by ``min_grant_year``, keeping duplicates and null IDs."""
    return CleaningRule(
        table="patents",
        source="raw_patents",
        needs=("patent_id", "patent_type", "patent_date", "patent_title"),
        missing_spellings=options.missing_spellings,
        derived={"year": leading_year("patent_date")},
        keep=col("year") >= options.min_grant_year,
        drop_reason=_year_rejection_reason(col("year")),
        scan_filter=col("patent_date") >= f"{options.min_grant_year:04d}",
        cohort_only=False,
    )


def application_rule(options: CleaningOptions) -> CleaningRule:
    """Keep each patent's first plausible filing in file order, not necessarily the earliest."""
    year = leading_year("filing_date")
    return CleaningRule(
        table="applications",
        source="raw_applications",
        needs=("line_no", "patent_id", "filing_date"),
        missing_spellings=options.missing_spellings,
        keep=year >= options.min_filing_year,
        drop_reason=_year_rejection_reason(year),
        unique_by=("patent_id",),
        first_by="line_no",
    )


def inventor_rule(options: CleaningOptions) -> CleaningRule:
    """Concatenate first and last names and deduplicate inventor records."""
    first_name_col = "disambig_inventor_name_first"
    last_name_col = "disambig_inventor_name_last"
    return CleaningRule(
        table="inventors",
        source="raw_inventors",
        needs=(
            "patent_id",
            "inventor_id",
            first_name_col,
            last_name_col,
            "location_id",
        ),
        missing_spellings=options.missing_spellings,
        derived={"name": full_name(first_name_col, last_name_col)},
        composed=("name",),
        unique_by=CLEAN_SCHEMAS["inventors"].names,
    )


def location_rule(options: CleaningOptions) -> CleaningRule:
    """Keep distinct (location, country) pairs; a location may map to multiple countries."""
    return CleaningRule(
        table="locations",
        source="raw_locations",
        needs=("location_id", "disambig_country"),
        missing_spellings=options.missing_spellings,
        derived={"country": col("disambig_country")},
        keep=isnotnull("country"),
        drop_reason=lit("no_country"),
        cohort_only=False,
        unique_by=CLEAN_SCHEMAS["locations"].names,
    )


def company_rule(options: CleaningOptions) -> CleaningRule:
    """Keep distinct assignee records for organisations, dropping individuals."""
    return CleaningRule(
        table="companies",
        source="raw_assignees",
        needs=(
            "patent_id",
            "assignee_id",
            "disambig_assignee_organization",
            "assignee_type",
        ),
        missing_spellings=options.missing_spellings,
        derived={"name": col("disambig_assignee_organization")},
        keep=isnotnull("name"),
        drop_reason=lit("no_organization"),
        unique_by=CLEAN_SCHEMAS["companies"].names,
    )


def abstract_rule(options: CleaningOptions) -> CleaningRule:
    """Keep all abstracts of cohort patents, including duplicates and nulls."""
    required_columns = CLEAN_SCHEMAS["abstracts"].names
    return CleaningRule(
        "abstracts", "raw_abstracts", required_columns, options.missing_spellings
    )


def classification_rule(options: CleaningOptions) -> CleaningRule:
    """Keep all CPC classifications of cohort patents."""
    required_columns = CLEAN_SCHEMAS["classifications"].names
    return CleaningRule(
        "classifications", "raw_cpc", required_columns, options.missing_spellings
    )


def claim_rule(options: CleaningOptions) -> CleaningRule:
    """Keep all reported claim counts of cohort patents, as strings."""
    return CleaningRule(
        "claims",
        "raw_patents",
        CLEAN_SCHEMAS["claims"].names,
        options.missing_spellings,
    )


_RULE_FACTORIES: dict[str, Callable[[CleaningOptions], CleaningRule]] = {
    "patents": patent_rule,
    "applications": application_rule,
    "inventors": inventor_rule,
    "locations": location_rule,
    "companies": company_rule,
    "abstracts": abstract_rule,
    "classifications": classification_rule,
    "claims": claim_rule,
}


def get_cleaning_rule(table: str, options: CleaningOptions) -> CleaningRule:
    """Return a table's rule. The link table has none, as it is derived from two clean tables."""
    return _RULE_FACTORIES[table](options)
