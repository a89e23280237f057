"""Schemas of the raw and clean tables.

Ids and dates are strings throughout: leading zeros matter in ids, and invalid dates must survive
cleaning so that the audits can report them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def string_schema(*columns: str, **overrides: DataType) -> StructType:
    """Build a schema of nullable columns, typed as strings unless listed in ``overrides``."""
    return StructType(
        [StructField(name, overrides.get(name, StringType())) for name in columns]
    )


RAW_SCHEMAS = {
    "raw_patents": string_schema(
        "patent_id", "patent_type", "patent_date", "patent_title", "num_claims"
    ),
    "raw_abstracts": string_schema("patent_id", "patent_abstract"),
    "raw_inventors": string_schema(
        "patent_id",
        "inventor_sequence",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "location_id",
    ),
    "raw_locations": string_schema("location_id", "disambig_city", "disambig_country"),
    "raw_assignees": string_schema(
        "patent_id",
        "assignee_sequence",
        "assignee_id",
        "disambig_assignee_individual_name",
        "disambig_assignee_organization",
        "assignee_type",
    ),
    "raw_applications": string_schema(
        "line_no", "application_id", "patent_id", "filing_date", line_no=LongType()
    ),
    "raw_cpc": string_schema(
        "patent_id", "cpc_sequence", "cpc_section", "cpc_subclass", "cpc_group"
    ),
    "patent_files": string_schema(
        "file_id", "file_name", "file_text", file_id=LongType()
    ),
    "patent_revisions": string_schema(
        "revision_id",
        "revised_at",
        "revision_kind",
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        revision_id=LongType(),
        revised_at=TimestampNTZType(),
    ),
}

CLEAN_SCHEMAS = {
    "patents": string_schema(
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        "year",
        year=IntegerType(),
    ),
    "applications": string_schema("patent_id", "filing_date"),
    "inventors": string_schema("patent_id", "inventor_id", "name", "location_id"),
    "locations": string_schema("location_id", "country"),
    "companies": string_schema("patent_id", "assignee_id", "name", "assignee_type"),
    "relationships": string_schema("patent_id", "inventor_id", "company_id"),
    "abstracts": string_schema("patent_id", "patent_abstract"),
    "classifications": RAW_SCHEMAS["raw_cpc"],
    "claims": string_schema("patent_id", "num_claims"),
}

# Every refresh builds the core tables; the optional ones are built on request.
CORE_TABLES = (
    "patents",
    "applications",
    "inventors",
    "locations",
    "companies",
    "relationships",
)
OPTIONAL_TABLES = ("abstracts", "classifications", "claims")

# Key columns that should be unique and non-null. These constraints are audited, never enforced.
DECLARED_KEYS = {
    "patents": "patent_id",
    "locations": "location_id",
    "applications": "patent_id",
}
