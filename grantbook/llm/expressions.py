"""Helpers that avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused or used in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as columns, replacing any with the same name.

    The struct is passed through a generator (``explode``) so that the optimiser does not inline it
    into downstream filters and projections, as it would with a plain column.
    """
    new_columns = df.select(inline(array(struct_column))).columns
    passthrough_columns = [
        col("row").getField(name).alias(name) for name in df.drop(*new_columns).columns
    ]
    nested_df = df.select(
        struct("*").alias("row"), explode(array(struct_column)).alias("record")
    )
    return nested_df.select(*passthrough_columns, "record.*")
