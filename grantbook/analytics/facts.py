"""Patent fact table, with one row per patent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, pmod, when, xxhash64

from grantbook.functions.dates import calendar_date
from grantbook.operators.joins import union_all
from grantbook.operators.portions import tasks_for
from grantbook.tables import PatentTables


def grant_lags(tables: PatentTables) -> DataFrame:
    """Return ``tables.grants`` with a parsed ``filing_date`` and the filing-to-grant ``lag_days``.

    The lag is null if either date is missing or invalid, or if the filing comes after the grant.
    """
    lag_days = datediff("grant_date", "filing_date")
    return (
        tables.grants.join(tables["applications"].hint("merge"), "patent_id", "left")
        .withColumn("filing_date", calendar_date("filing_date"))
        .withColumn("lag_days", when(lag_days >= 0, lag_days))
    )


def with_party_counts(tables: PatentTables, patents: DataFrame) -> DataFrame:
    """Add each patent's distinct ``inventor_count``, ``company_count`` and ``country_count``.

    ``patents`` must belong to the cohort. The three counts share one aggregation: with three
    separately deduplicated joins, a task would hold all their sort buffers and hash tables at once.
    The partition count scales with the row count to keep per-task hash tables bounded.
    """
    row_count = sum(
        tables.unscoped(name).count() for name in ("patents", "inventors", "companies")
    )
    num_partitions = tasks_for(patents.sparkSession, row_count)
    inventor_countries = tables.with_country(tables.unscoped("inventors"))
    count_specs = {
        "inventor_count": (tables.identified("inventors"), "inventor_id"),
        "company_count": (tables.identified("companies"), "assignee_id"),
        "country_count": (
            inventor_countries.select("patent_id", "country").distinct(),
            "country",
        ),
    }
    party_links = union_all(
        df.select("patent_id", lit(kind).alias("kind"), col(column).alias("party"))
        for kind, (df, column) in enumerate(count_specs.values())
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(name)
        for kind, name in enumerate(count_specs)
    ]
    # Salt by party hash to spread patents with very large teams across tasks. Each party maps to
    # one bucket, so the per-bucket distinct counts can be summed.
    counts = (
        party_links.withColumn("lane", pmod(xxhash64("party"), lit(num_partitions)))
        .repartition(num_partitions, "patent_id", "lane")
        .distinct()
        .groupBy("patent_id", "lane")
        .agg(*count_exprs)
        .repartition(num_partitions, "patent_id")
        .groupBy("patent_id")
        .agg(*[F.sum(name).alias(name) for name in count_specs])
    )
    return (
        patents.repartition(num_partitions, "patent_id")
        .join(counts.hint("merge"), "patent_id", "left")
        .fillna(0, list(count_specs))
    )


def patent_facts(tables: PatentTables) -> DataFrame:
    """Return each patent's type, year, dates, grant lag, and inventor, owner and country counts."""
    return with_party_counts(tables, grant_lags(tables))
