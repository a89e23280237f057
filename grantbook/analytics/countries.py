"""Country trends, international collaboration and inventor migration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    countDistinct,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    size,
    sort_array,
    struct,
    when,
)

from grantbook.operators.joins import semi_join, skew_join
from grantbook.operators.pairs import pairs_within
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables


def inventor_countries_with_year(tables: PatentTables) -> DataFrame:
    """Return inventor rows with ``country`` and patent ``year``. May contain duplicates."""
    return tables.with_year(tables.with_country(tables.unscoped("inventors")))


def _country_set_counts(tables: PatentTables) -> DataFrame:
    """Count ``patents`` by ``year`` and exact set of inventor ``countries``.

    Set size is bounded by the number of country codes, and a few sets cover most patents.
    """
    return (
        inventor_countries_with_year(tables)
        .groupBy("patent_id", "year")
        .agg(sort_array(collect_set("country")).alias("countries"))
        .groupBy("year", "countries")
        .agg(count("*").alias("patents"))
    )


def country_yearly_trends(tables: PatentTables) -> DataFrame:
    """Compute whole and fractional patent counts, global share and growth per country and year.

    The fractional count splits each patent equally among its countries, so shares add up to 100.
    """
    previous_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    previous_count = F.sum("patent_count").over(previous_year_window)
    global_total = F.sum("fractional_count").over(Window.partitionBy("year"))
    return (
        _country_set_counts(tables)
        .withColumn("country", explode("countries"))
        .groupBy("country", "year")
        .agg(
            F.sum("patents").alias("patent_count"),
            F.sum(col("patents") / size("countries")).alias("fractional_count"),
        )
        .withColumn("share_pct", 100 * col("fractional_count") / global_total)
        .withColumn(
            "growth_pct", 100 * (col("patent_count") - previous_count) / previous_count
        )
    )


def country_collaboration(tables: PatentTables) -> DataFrame:
    """Compute the shared patent count and Jaccard index for each pair of countries."""
    set_members = materialize(
        _country_set_counts(tables)
        .groupBy("countries")
        .agg(F.sum("patents").alias("patents"))
        .withColumn("country", explode("countries")),
        "country-sets",
    )
    totals = set_members.groupBy("country").sum("patents")
    return (
        pairs_within(set_members, ["countries", "patents"], "country")
        .groupBy(
            col("a.country").alias("country_a"), col("b.country").alias("country_b")
        )
        .agg(F.sum("patents").alias("shared_patents"))
        .join(totals.toDF("country_a", "patents_a"), "country_a")
        .join(totals.toDF("country_b", "patents_b"), "country_b")
        .select("country_a", "country_b", "shared_patents", "patents_a", "patents_b")
        .withColumn(
            "jaccard", expr("shared_patents / (patents_a + patents_b - shared_patents)")
        )
    )


def inventor_country_flows(tables: PatentTables) -> DataFrame:
    """Compute yearly gross and net inventor migration between countries.

    An inventor's country in a year is the one with the most patents. Ties break alphabetically.
    """
    inventor_window = Window.partitionBy("inventor_id").orderBy("year")
    flow_keys = ["from_country", "to_country"]
    country_pair_window = Window.partitionBy(
        "year", least(*flow_keys), greatest(*flow_keys)
    )
    reverse_count = F.sum("inventor_count").over(country_pair_window) - col(
        "inventor_count"
    )
    return (
        inventor_countries_with_year(tables)
        .where("inventor_id IS NOT NULL")
        .groupBy("inventor_id", "year", "country")
        .agg(countDistinct("patent_id").alias("patents"))
        .groupBy("inventor_id", "year")
        .agg(F.min(struct(-col("patents"), "country"))["country"].alias("to_country"))
        .withColumn("from_country", lag("to_country").over(inventor_window))
        .where("from_country != to_country")
        .groupBy("year", *flow_keys)
        .agg(count("*").alias("inventor_count"))
        .withColumn("net_count", col("inventor_count") - reverse_count)
    )


def fill_missing_countries(tables: PatentTables) -> DataFrame:
    """Impute each missing country from the inventor's nearest patent in time with a known country.

    Ties break by earlier grant date, then alphabetically by country. The lookup uses one row per
    inventor and grant date, so each window partition is bounded by the number of distinct dates.
    """
    links = (
        tables.with_country(tables.identified("inventors"), "left")
        .transform(skew_join, tables.grants, "patent_id")
        .groupBy("patent_id", "inventor_id", "grant_date")
        .agg(F.min("country").alias("country"))
        .transform(materialize, "links")
    )
    missing_country = links.where("country IS NULL").drop("country")
    nearest_match = least(_last_located_day(asc), _last_located_day(desc))
    country_lookup = (
        semi_join(links, missing_country, "inventor_id")
        .where("grant_date IS NOT NULL")
        .groupBy("inventor_id", "grant_date")
        .agg(F.min("country").alias("country"))
        .select("inventor_id", "grant_date", nearest_match.alias("nearest"))
    )
    return skew_join(
        missing_country, country_lookup, ["inventor_id", "grant_date"], "left"
    ).select("patent_id", "inventor_id", "nearest.at.country", "nearest.gap_days")


def _last_located_day(sort_order: Callable[[str], Column]) -> Column:
    """Return the inventor's last known country in ``sort_order``, its date and the gap in days."""
    running_window = Window.partitionBy("inventor_id").orderBy(sort_order("grant_date"))
    known_location = when(isnotnull("country"), struct("grant_date", "country"))
    last_known = last(known_location, ignorenulls=True).over(running_window)
    gap = F.abs(datediff("grant_date", last_known["grant_date"]))
    return when(gap.isNotNull(), struct(gap.alias("gap_days"), last_known.alias("at")))
