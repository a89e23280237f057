"""Rankings of inventors, companies and countries by patent count.

Entities are grouped by id rather than name, and null ids form a single group. If an id has several
name variants, the lexicographically smallest is shown. Ties are broken by ascending id, nulls last.

Top-N queries group by id only so that Spark can use hash aggregation, then join in the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, countDistinct, desc, row_number

from grantbook.operators.counting import distinct_counts
from grantbook.operators.ranking import (
    descending_sort_keys,
    ranked,
    top_rows,
    top_rows_per_group,
)
from grantbook.tables import ENTITY_ID_COLUMNS, PatentTables


def patent_counts(tables: PatentTables, table: str) -> DataFrame:
    """Count distinct patents per id in ``inventors`` or ``companies``, as ``patent_count``."""
    links = (
        tables.with_repeats(table)
        .select("patent_id", ENTITY_ID_COLUMNS[table])
        .distinct()
    )
    return links.groupBy(ENTITY_ID_COLUMNS[table]).agg(
        count("patent_id").alias("patent_count")
    )


def _with_names(
    tables: PatentTables, top_n: DataFrame, n: int, mentions: DataFrame
) -> DataFrame:
    """Insert ``name`` between the last two columns of ``top_n``, which must be id and count."""
    *leading_columns, id_column, count_column = top_n.columns
    names = mentions.select("patent_id", col(id_column).alias("_id"), "name")
    top_n_names = names.join(broadcast(top_n), col("_id").eqNullSafe(col(id_column)))
    return (
        tables.scoped(top_n_names)
        .groupBy(top_n.columns)
        .agg(F.min("name").alias("name"))
        .orderBy("position")
        .limit(n)
        .select(*leading_columns, id_column, "name", count_column)
    )


def _top_entities(tables: PatentTables, table: str, n: int) -> DataFrame:
    top_n = top_rows(
        patent_counts(tables, table),
        n,
        descending_sort_keys("patent_count", ENTITY_ID_COLUMNS[table]),
    )
    return _with_names(tables, top_n, n, tables.unscoped(table))


def top_inventors(tables: PatentTables, n: int) -> DataFrame:
    """Return the top ``n`` inventors by patent count."""
    return _top_entities(tables, "inventors", n)


def top_companies(tables: PatentTables, n: int) -> DataFrame:
    """Return the top ``n`` companies by patent count. Co-owned patents count once per owner."""
    return _top_entities(tables, "companies", n)


def top_countries(tables: PatentTables, n: int) -> DataFrame:
    """Return the top ``n`` countries by patent count. Each patent counts once per country."""
    counts = tables.country_links.groupBy("country").agg(
        count("*").alias("patent_count")
    )
    return top_rows(counts, n, descending_sort_keys("patent_count", "country"))


def top_inventor_per_country(tables: PatentTables, n: int) -> DataFrame:
    """Find each country's top inventor and return the ``n`` with the most patents.

    Each inventor is assigned to the country where they have the most patents, and ranked there by
    their patents with a known location across all countries.
    """
    window = Window.partitionBy("inventor_id")
    primary_countries = (
        distinct_counts(
            tables.located_mentions, ["inventor_id"], "country", "patent_id"
        )
        .withColumn("patent_count", F.sum("share").over(window))
        .withColumn(
            "choice", row_number().over(window.orderBy(desc("count"), "country"))
        )
        .where("choice = 1")
        .select("country", "inventor_id", "patent_count")
    )
    top_per_country = top_rows_per_group(
        primary_countries,
        ["country"],
        1,
        descending_sort_keys("patent_count", "inventor_id"),
    )
    top_n = top_rows(
        top_per_country.drop("position"),
        n,
        descending_sort_keys("patent_count", "country"),
    )
    return _with_names(
        tables, top_n, n, tables.with_country(tables.unscoped("inventors"))
    )


def inventor_ranking(
    tables: PatentTables, n: int | None = None, buckets: int = 10
) -> DataFrame:
    """Return the overall rank, dense rank and decile of the top ``n`` inventors (default: all)."""

    def add_ranks(counts: DataFrame) -> DataFrame:
        return ranked(counts, "patent_count", "inventor_id", buckets, n).select(
            "position",
            "rank",
            "dense_rank",
            col("bucket").alias("decile"),
            *counts.columns,
        )

    if n is not None:
        top_n = add_ranks(patent_counts(tables, "inventors"))
        return _with_names(tables, top_n, n, tables.unscoped("inventors"))
    agg_exprs = F.min("name").alias("name"), countDistinct("patent_id").alias(
        "patent_count"
    )
    return add_ranks(tables["inventors"].groupBy("inventor_id").agg(*agg_exprs))
