"""Grouped counts that require multi-stage aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    row_number,
    struct,
    when,
)


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` of distinct ``id_col`` values per group and ``value_col``.

    ``share`` counts each ID only under its first value, so a group's shares sum to its distinct
    total. Columns in ``min_cols`` are aggregated with ``min``.
    """
    min_aggs = [F.min(name).alias(name) for name in min_cols]
    # One sort finds both duplicates and first values, so no task also has to hash all its rows.
    window = Window.partitionBy(id_col, *keys).orderBy(value_col)
    is_first = row_number().over(window) == 1
    is_new = is_first | ~lag(value_col).over(window).eqNullSafe(col(value_col))
    return (
        df.withColumns({"_is_first": is_first, "_is_new": is_new})
        .groupBy(*keys, value_col)
        .agg(
            count_if("_is_new").alias("count"),
            count_if("_is_first").alias("share"),
            *min_aggs,
        )
    )


def most_common(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the value with the most distinct IDs per group, breaking ties by smallest value.

    Also returns that value's ``top_count``, the group's number of distinct values (``value_count``)
    and its number of distinct IDs (``total_count``), which may be less than the sum over values.
    """
    # Repartition so the counting does not run in tasks that hold sort buffers from upstream joins.
    return (
        distinct_counts(
            df.repartition(id_col, *keys), keys, value_col, id_col, min_cols
        )
        .groupBy(*keys)
        .agg(
            F.min(struct(-col("count"), value_col))[value_col].alias(value_col),
            F.max("count").alias("top_count"),
            count("*").alias("value_count"),
            F.sum("share").alias("total_count"),
            *[F.min(name).alias(name) for name in min_cols],
        )
    )


def distinct_cube(df: DataFrame, dimensions: Sequence[str], id_col: str) -> DataFrame:
    """Count distinct non-null IDs for every subset of a few low-cardinality dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, like SQL's ``grouping_id``. SQL's ``CUBE``
    would shuffle every row once per grouping set. Here each ID is shuffled once with its set of
    cube cells, which is no larger than the result, and the rolled-up cells are derived locally.
    """

    def roll_up_cells(grouping_id: int) -> Column:
        bits = dict(zip(dimensions, f"{grouping_id:0{len(dimensions)}b}", strict=True))
        fields = [
            f"IF({bit} = 1, NULL, cell.{name}) AS {name}" for name, bit in bits.items()
        ]
        cell_sql = f"struct({grouping_id} AS rolled_up, {', '.join(fields)})"
        return expr(f"array_distinct(transform(cells, cell -> {cell_sql}))")

    return (
        df.where(isnotnull(id_col))
        .groupBy(id_col)
        .agg(collect_set(struct(*dimensions)).alias("cells"))
        .select(inline(concat(*map(roll_up_cells, range(2 ** len(dimensions))))))
        .groupBy("rolled_up", *dimensions)
        .count()
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], salt_col: str
) -> DataFrame:
    """Return the rows that deduplication would drop: all but the first of each group.

    ``salt_col`` must split the input into parts of bounded size, as the input partition ID does.
    The first pass selects one row per group and salt, and the second selects among those, so no
    task receives all the duplicates of a hot key.
    """

    def is_duplicate(salt: Column | str) -> Column:
        return row_number().over(Window.partitionBy(*keys, salt).orderBy(*order_by)) > 1

    return (
        df.withColumn("_later_in_lane", is_duplicate(salt_col))
        .withColumn("_later", is_duplicate(when(col("_later_in_lane"), col(salt_col))))
        .where("_later_in_lane OR _later")
        .drop("_later_in_lane", "_later")
    )
