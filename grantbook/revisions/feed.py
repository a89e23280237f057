"""Process the revision feed, which may contain late, out-of-order and duplicate records.

A revision either supplies a full patent record (``upsert``) or deletes it (``withdraw``). Rows with
the same ``revision_id`` are duplicates. Revisions are ordered by ``revised_at``, then by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from grantbook.functions.missing import (
    MISSING_VALUE_MARKERS,
    null_if_missing,
    nullify_missing_values,
)
from grantbook.operators.sequences import OrderedGroups

PATENT_FIELDS = ("patent_type", "patent_date", "patent_title")
REVISION_ORDER = ("revised_at", "revision_id")


def _rejection_reason(missing_markers: Sequence[str]) -> Column:
    is_known_kind = col("revision_kind").isin("upsert", "withdraw").eqNullSafe(True)
    return (
        when(null_if_missing("patent_id", missing_markers).isNull(), "no_patent_id")
        .when(isnull("revised_at"), "no_revision_time")
        .when(~is_known_kind, "unknown_kind")
    )


def get_invalid_revisions(
    feed: DataFrame, missing_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Return the distinct invalid revisions with their raw values and a rejection ``reason``."""
    return (
        feed.withColumn("reason", _rejection_reason(missing_markers))
        .where("reason IS NOT NULL")
        .distinct()
    )


def get_valid_revisions(
    feed: DataFrame, missing_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Return valid revisions, including duplicates. Patent fields are nulled for withdrawals."""
    is_upsert = col("revision_kind") == "upsert"
    valid_df = nullify_missing_values(
        feed.where(_rejection_reason(missing_markers).isNull()), missing_markers
    )
    return valid_df.withColumns(
        {name: when(is_upsert, col(name)) for name in PATENT_FIELDS}
    )


def get_latest_revisions(valid_df: DataFrame) -> DataFrame:
    """Return the latest revision for each patent."""
    latest = F.max(struct(*REVISION_ORDER, *PATENT_FIELDS))
    return (
        valid_df.groupBy("patent_id")
        .agg(latest.alias("latest"))
        .select("patent_id", "latest.*")
    )


def revision_history(
    feed: DataFrame, missing_markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Build each patent's SCD Type 2 history. The current version has a null ``valid_to``.

    A revision that leaves the previous state unchanged does not create a new version.
    """
    state = struct("revision_kind", *PATENT_FIELDS)
    return (
        OrderedGroups.of(
            get_valid_revisions(feed, missing_markers).distinct(),
            ["patent_id"],
            REVISION_ORDER,
        )
        .with_previous("state_before", state)
        .where(~state.eqNullSafe(col("state_before")))
        .numbered("version_no")
        .with_next("valid_to", "revised_at")
        .rows.select(
            "patent_id",
            "version_no",
            "revision_id",
            "revision_kind",
            *PATENT_FIELDS,
            col("revised_at").alias("valid_from"),
            "valid_to",
        )
    )
