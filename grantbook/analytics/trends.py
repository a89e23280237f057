"""Trends in grant counts, grant lag and inventor team size.

Window functions run over counts aggregated by month or lag in days, so window partition sizes are
bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    last_day,
    lead,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from grantbook.analytics.facts import grant_lags, with_party_counts
from grantbook.functions.dates import month_sequence
from grantbook.operators.counting import distinct_cube
from grantbook.operators.joins import anti_join, skew_join, union_all
from grantbook.tables import PatentTables


def _fill_missing_months(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Add a zero-filled row for each missing ``month`` within a group's date range."""
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    value_columns = [name for name in monthly.columns if name not in (*keys, "month")]
    return (
        monthly.withColumn("until", coalesce(add_months(next_month, -1), "month"))
        .withColumn("each", explode(month_sequence("month", "until")))
        .select(
            *keys,
            col("each").alias("month"),
            *[
                expr(f"IF(each = month, {name}, 0)").alias(name)
                for name in value_columns
            ],
        )
    )


def monthly_grant_trend(tables: PatentTables) -> DataFrame:
    """Return gap-filled monthly grants per type, with trailing 12-month and running totals."""
    monthly = (
        tables.grants.where("grant_date IS NOT NULL")
        .groupBy("patent_type", trunc("grant_date", "month").alias("month"))
        .agg(count("*").alias("patent_count"))
    )
    running_window = Window.partitionBy("patent_type").orderBy("month")
    return _fill_missing_months(monthly, ["patent_type"]).select(
        "patent_type",
        col("month").alias("month_start"),
        "patent_count",
        F.sum("patent_count")
        .over(running_window.rowsBetween(-11, 0))
        .alias("trailing_12"),
        F.sum("patent_count").over(running_window).alias("running_total"),
    )


def pending_backlog(tables: PatentTables) -> DataFrame:
    """Compute monthly filings and grants, and the size and mean age of the month-end backlog.

    Each patent produces one filing event and one grant event. Running sums over these events give
    the backlog's size and the sum of its filing dates, avoiding a row per patent and month.
    """
    filing_day = unix_date("filing_date").cast("long")

    def build_event(date_column: str, delta: int) -> Column:
        return struct(
            trunc(date_column, "month").alias("month"), lit(delta).alias("step")
        )

    monthly = (
        grant_lags(tables)
        .where("lag_days IS NOT NULL")
        .select(
            "filing_date",
            inline(array(build_event("filing_date", 1), build_event("grant_date", -1))),
        )
        .groupBy("month")
        .agg(
            count_if(col("step") > 0).alias("filed_count"),
            count_if(col("step") < 0).alias("granted_count"),
            F.sum(col("step") * filing_day).alias("filing_days"),
        )
    )
    running_window = Window.orderBy("month")
    pending = F.sum(col("filed_count") - col("granted_count")).over(running_window)
    total_age = pending * unix_date(last_day("month")) - F.sum("filing_days").over(
        running_window
    )
    return _fill_missing_months(monthly, []).select(
        last_day("month").alias("month_end"),
        "filed_count",
        "granted_count",
        pending.alias("pending_count"),
        try_divide(total_age, pending).alias("mean_age_days"),
    )


def grant_lag_by_year(tables: PatentTables) -> DataFrame:
    """Compute the mean, exact median, 90th percentile and maximum lag per grant year and type."""
    group_window = Window.partitionBy("year", "patent_type")
    valid_count = when(isnotnull("lag_days"), col("count")).otherwise(0)

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("at_or_below") >= percent * col("n"), col("lag_days"))
        )

    return (
        grant_lags(tables)
        .groupBy("year", "patent_type", "lag_days")
        .count()
        .withColumn(
            "at_or_below", F.sum(valid_count).over(group_window.orderBy("lag_days"))
        )
        .withColumn("n", F.sum(valid_count).over(group_window))
        .groupBy("year", "patent_type")
        .agg(
            F.sum("count").alias("patent_count"),
            F.sum(valid_count).alias("measured_count"),
            try_divide(F.sum(col("lag_days") * valid_count), F.sum(valid_count)).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("lag_days").alias("max_days"),
        )
    )


def team_size_by_year(tables: PatentTables) -> DataFrame:
    """Count total, international and unassigned patents per year and inventor team size."""
    yearly_total = F.sum("patent_count").over(Window.partitionBy("year"))
    return (
        with_party_counts(tables, tables.patent_years)
        .groupBy("year", col("inventor_count").alias("team_size"))
        .agg(
            count("*").alias("patent_count"),
            count_if(col("country_count") >= 2).alias("international_count"),
            count_if(col("company_count") == 0).alias("unowned_count"),
        )
        .select(
            "year",
            "team_size",
            "patent_count",
            (100 * col("patent_count") / yearly_total).alias("share_pct"),
            "international_count",
            "unowned_count",
        )
    )


def grant_cube(tables: PatentTables) -> DataFrame:
    """Count distinct patents and inventors over a cube of year, patent type and inventor country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for type and 1 for
    country. Null is a regular grouping value, so inventor rows without a country and patents
    without inventors are included.
    """
    dimensions = ["year", "patent_type", "country"]
    inventor_countries = tables.with_country(tables.unscoped("inventors"), "left")
    fact_rows = union_all(
        [
            skew_join(inventor_countries, tables.grants, "patent_id"),
            anti_join(tables.grants, tables.unscoped("inventors"), "patent_id"),
        ]
    )
    measures = {"patent_count": "patent_id", "inventor_count": "inventor_id"}
    cubes = union_all(
        distinct_cube(fact_rows, dimensions, column).withColumnRenamed("count", name)
        for name, column in measures.items()
    )
    return cubes.groupBy("rolled_up", *dimensions).agg(
        *[zeroifnull(F.max(name)).alias(name) for name in measures]
    )
