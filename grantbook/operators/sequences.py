"""Skew-resistant ``row_number``, ``lag`` and ``lead`` over ordered groups of any size.

A window function sends each group to one task. Here the rows are first range-partitioned into
slices of similar size, so a large group spans many slices. Windows then run within each slice,
and a broadcast table with one row per slice supplies the values needed across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    spark_partition_id,
    struct,
    when,
)

from grantbook.sources.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted within each group by ``order``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition ``df``. ``order`` is ascending and must have no ties within a group.

        The result is materialized because range partition boundaries are non-deterministic.
        """
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
        return cls(materialize(sliced_df, "slices"), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice ID."""
        return self.sliced.drop(SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the groups to the rows that satisfy ``condition``."""
        return replace(self, sliced=materialize(self.sliced.where(condition), "slices"))

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        offset = F.sum("count").over(Window.partitionBy("_group").orderBy(SLICE)) - col(
            "count"
        )
        # Only a slice's first group can start in an earlier slice, so each has at most one offset.
        offsets_df = (
            self.sliced.groupBy(SLICE, self._group.alias("_group"))
            .count()
            .select(SLICE, "_group", offset.alias("_carry"))
            .where("_carry > 0")
        )
        row_number = F.row_number().over(self._in_slice) + coalesce(self._carry, lit(0))
        return self._with_carried(offsets_df, output_col, row_number)

    def with_previous(self, output_col: str, value: Column | str) -> OrderedGroups:
        """Add ``value`` from the group's previous row (``lag``); null for the first row."""
        return self._with_neighbour(output_col, value, lag, max_by)

    def with_next(self, output_col: str, value: Column | str) -> OrderedGroups:
        """Add ``value`` from the group's next row (``lead``); null for the last row."""
        return self._with_neighbour(output_col, value, lead, min_by)

    def _with_neighbour(
        self,
        output_col: str,
        value: Column | str,
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> OrderedGroups:
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        wrapped = named_struct(lit("value"), value)
        boundary = struct(self._group.alias("_group"), wrapped.alias("_carry"))
        boundaries_df = (
            self.sliced.groupBy(SLICE)
            .agg(boundary_agg(boundary, struct(*self.keys, *self.order)).alias("edge"))
            .select(SLICE, shift_fn("edge").over(Window.orderBy(SLICE)).alias("edge"))
            .select(SLICE, "edge.*")
        )
        shifted_value = coalesce(shift_fn(wrapped).over(self._in_slice), self._carry)[
            "value"
        ]
        return self._with_carried(boundaries_df, output_col, shifted_value)

    def _with_carried(
        self, carry_df: DataFrame, output_col: str, expr: Column
    ) -> OrderedGroups:
        joined_df = self.sliced.join(broadcast(carry_df), SLICE, "left")
        return replace(
            self, sliced=joined_df.withColumn(output_col, expr).drop("_group", "_carry")
        )

    @property
    def _group(self) -> Column:
        return struct(*self.keys) if self.keys else lit(True)

    @property
    def _carry(self) -> Column:
        return when(col("_group") == self._group, col("_carry"))

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)
