"""Top-N, ranking and NTILE operators that avoid a single-partition sort of the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    isnull,
    lit,
    rank,
    row_number,
)

from grantbook.operators.sequences import OrderedGroups
from grantbook.sources.scratch import materialize_counted


def descending_sort_keys(value_col: str, tiebreak_col: str) -> list[Column]:
    """Return ascending sort keys for ``value_col DESC, tiebreak_col ASC``, null tiebreakers last."""
    return [-col(value_col), isnull(tiebreak_col), col(tiebreak_col)]


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based ``position``.

    For ``n`` up to 1,000, Spark applies the limit per task before the shuffle, which avoids skew.
    """
    numbered_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.where(col("position") <= n).withColumn(
        "position", col("position").cast("long")
    )


def rank_levels(df: DataFrame, count_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``tied`` (row count), ``rank`` and ``dense_rank`` per group and ``count_col`` value.

    Counts that sum to S have fewer than sqrt(2S) distinct values, so the window stays small.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(count_col))
    return (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("tied"))
        .withColumn("rank", F.sum("tied").over(rank_window) - col("tied") + 1)
        .withColumn("dense_rank", row_number().over(rank_window).cast("long"))
    )


def ntile_from_position(position: Column, total_rows: Column, buckets: int) -> Column:
    """Compute SQL ``NTILE`` from a row number. Bucket sizes differ by at most one, larger first."""

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    base_size = int_div(total_rows, lit(buckets))
    num_large_buckets = total_rows % buckets
    large_bucket_index = int_div(position - 1, base_size + 1)
    small_bucket_index = int_div(
        position - 1 - num_large_buckets, greatest(base_size, lit(1))
    )
    return 1 + greatest(large_bucket_index, small_bucket_index)


def ranked(
    df: DataFrame, count_col: str, tiebreak_col: str, buckets: int, n: int | None = None
) -> DataFrame:
    """Add ``position``, ``rank``, ``dense_rank`` and ``bucket`` by descending ``count_col``.

    If ``n`` is set, return only the top ``n`` rows; ranks and buckets still reflect the full input.
    """
    order_by = descending_sort_keys(count_col, tiebreak_col)
    if n is not None:
        materialized_df, total_rows = materialize_counted(df, "ranked")
        # Every row with a higher count is also in the top n, so ranking only these rows is exact.
        rank_window = Window.orderBy(desc(count_col))
        return top_rows(materialized_df, n, order_by).select(
            "*",
            rank().over(rank_window).cast("long").alias("rank"),
            dense_rank().over(rank_window).cast("long").alias("dense_rank"),
            ntile_from_position(col("position"), lit(total_rows), buckets).alias(
                "bucket"
            ),
        )
    ordered = OrderedGroups.of(df, [], order_by)
    ranks_df = rank_levels(ordered.rows, count_col).withColumn(
        "total", F.sum("tied").over(Window.partitionBy())
    )
    return (
        ordered.numbered("position")
        .rows.join(broadcast(ranks_df), count_col)
        .withColumn(
            "bucket", ntile_from_position(col("position"), col("total"), buckets)
        )
        .drop("tied", "total")
    )
