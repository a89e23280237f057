"""Detect missing-value markers from delimited files and replace them with null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The default NA values in pandas. Note that "NA" is also Namibia's country code.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _is_missing_sql(column: str, markers: Sequence[str]) -> str:
    # A SQL string needs one JVM call, whereas ``isin`` makes several per marker.
    escaped = (marker.replace("\\", "\\\\").replace("'", "\\'") for marker in markers)
    literals = ", ".join(f"'{marker}'" for marker in escaped)
    return f"`{column}` IN ({literals})" if markers else "FALSE"


def _null_if_missing_sql(column: str, markers: Sequence[str]) -> str:
    return f"IF({_is_missing_sql(column, markers)}, NULL, `{column}`)"


def is_missing_marker(
    column: str, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Check whether the value exactly matches one of ``markers``, including case and whitespace."""
    return expr(_is_missing_sql(column, markers))


def null_if_missing(
    column: str, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Return the column's value, or null if it is a missing-value marker."""
    return expr(_null_if_missing_sql(column, markers))


def nullify_missing_values(
    df: DataFrame, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    select_exprs = {name: f"`{name}`" for name in df.columns}
    for name in text_columns(df):
        select_exprs[name] = f"{_null_if_missing_sql(name, markers)} AS `{name}`"
    return df.selectExpr(*select_exprs.values())


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]
