"""Approximate aggregations using mergeable sketches to avoid the shuffle cost of exact counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from grantbook.analytics.countries import inventor_countries_with_year
from grantbook.analytics.facts import grant_lags
from grantbook.operators.joins import skew_join, union_all
from grantbook.tables import PatentTables

# 2**14 registers: at most 16 KiB per HyperLogLog sketch, with a standard error below 1%.
HLL_PRECISION = 14

# Quantile estimates have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000

# This gives 16,384 counters, so frequent-item estimates are off by at most 0.022% of the rows.
TRACKED_ITEMS = 10_000

# Frequent-item sketches are merged in this many groups first, so that no task merges them all.
SKETCH_MERGE_GROUPS = 64


def country_year_sketches(tables: PatentTables) -> DataFrame:
    """Build HyperLogLog sketches of distinct ``patents`` and ``inventors`` per country and year."""
    return (
        inventor_countries_with_year(tables)
        .groupBy("country", "year")
        .agg(
            hll_sketch_agg("patent_id", HLL_PRECISION).alias("patents"),
            hll_sketch_agg("inventor_id", HLL_PRECISION).alias("inventors"),
        )
    )


def estimate_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patents and inventors per country and year. Null keys mark rollups."""
    estimates = [
        hll_sketch_estimate(hll_union_agg("patents")).alias("patent_estimate"),
        hll_sketch_estimate(hll_union_agg("inventors")).alias("inventor_estimate"),
    ]
    grouped = sketches.groupingSets(
        [["country", "year"], ["country"], ["year"]], "country", "year"
    )
    # Unlike a cube, a global aggregation returns a grand total row even for empty input.
    return union_all([grouped.agg(*estimates), sketches.agg(*estimates)])


def company_lag_quantiles(tables: PatentTables) -> DataFrame:
    """Count non-null grant lags per company and estimate their 50th, 90th and 99th percentiles."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "lag_days", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    lags = grant_lags(tables).where("lag_days IS NOT NULL")
    return (
        skew_join(tables.identified("companies"), lags, "patent_id")
        .select("patent_id", "assignee_id", "lag_days")
        .distinct()
        .groupBy("assignee_id")
        .agg(
            count("*").alias("measured_count"),
            *[
                quantiles[index].alias(f"p{percent}_days")
                for index, percent in enumerate(percents)
            ],
        )
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values whose ``row_estimate`` is at least ``min_share`` of the exact ``total_rows``.

    Runs in one pass and shuffles only sketches. Nulls are excluded from the results and the total.
    """
    accumulate = expr(f"approx_top_k_accumulate(`{column}`, {TRACKED_ITEMS}) AS sketch")
    combine = expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch")
    estimates = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    return (
        df.where(isnotnull(column))
        .withColumn("group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("group")
        .agg(accumulate, count("*").alias("rows"))
        .groupBy(lit("all"))
        .agg(combine, F.sum("rows").alias("total_rows"))
        .selectExpr(estimates, "total_rows")
        .where(col("count") >= min_share * col("total_rows"))
        .toDF(column, "row_estimate", "total_rows")
    )
