"""Joins and unions."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantbook.session import enable_skew_join_optimization


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that lets Spark split hot keys in ``rows``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    If ``other`` was just grouped by the join key, Spark would reuse that partitioning and process
    the hot key in one task. Joining on an equivalent expression hides the partitioning from the
    planner. This costs one extra shuffle of ``other``, the smaller side, unless it is broadcast.
    """
    enable_skew_join_optimization(rows.sparkSession)
    keys = [on] if isinstance(on, str) else on
    condition = " AND ".join(
        f"`{key}` = greatest(`_other_{key}`, `_other_{key}`)" for key in keys
    )
    aliases = {key: f"_other_{key}" for key in keys}
    return rows.join(other.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose join key exists in ``other``. Either side may be skewed."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose join key is null or has no match in ``other``."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
