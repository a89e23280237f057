"""Technology analytics based on each patent's CPC classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, when, zeroifnull

from grantbook.operators.counting import distinct_counts
from grantbook.operators.joins import skew_join
from grantbook.operators.pairs import pairs_within
from grantbook.operators.ranking import descending_sort_keys, top_rows_per_group
from grantbook.operators.similarity import RECALL, NeighbourSearch
from grantbook.sources.files import InputError
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables


def _class_links(tables: PatentTables, level: str) -> DataFrame:
    """Return distinct pairs of cohort ``patent_id`` and non-null class at ``level``."""
    classes = tables.unscoped("classifications").where(isnotnull(level))
    return tables.scoped(classes).select("patent_id", level).distinct()


def _join_patent_classes(
    tables: PatentTables, links: DataFrame, level: str
) -> DataFrame:
    """Join ``links`` to their patents' classes, returning one row per link and class."""
    return skew_join(_class_links(tables, level), links, "patent_id")


def company_class_counts(tables: PatentTables, level: str) -> DataFrame:
    """Count distinct ``patents`` per company and class at ``level``.

    ``classified_count`` is the company's number of distinct patents with any class at that level.
    """
    links = _join_patent_classes(tables, tables.company_links, level)
    counts = materialize(
        distinct_counts(links, ["assignee_id"], level, "patent_id"), "classes"
    )
    totals = counts.groupBy("assignee_id").agg(F.sum("share").alias("classified_count"))
    return counts.selectExpr("assignee_id", level, "count AS patents").join(
        totals, "assignee_id"
    )


def technology_leaders(tables: PatentTables, n: int) -> DataFrame:
    """Return the top ``n`` companies per subclass, with their share of all its patents."""
    classes = _class_links(tables, "cpc_subclass")
    totals = classes.groupBy("cpc_subclass").agg(F.count("*").alias("all_patents"))
    owners = (
        tables.scoped(tables.identified("companies"))
        .groupBy("patent_id", "assignee_id")
        .agg(F.min("name").alias("name"))
    )
    counts = (
        _join_patent_classes(tables, owners, "cpc_subclass")
        .groupBy("cpc_subclass", "assignee_id")
        .agg(F.min("name").alias("name"), F.count("*").alias("patent_count"))
    )
    sort_keys = descending_sort_keys("patent_count", "assignee_id")
    return (
        top_rows_per_group(counts, ["cpc_subclass"], n, sort_keys)
        .join(totals, "cpc_subclass")
        .withColumn("share_pct", 100 * col("patent_count") / col("all_patents"))
        .select(
            "cpc_subclass",
            "position",
            "assignee_id",
            "name",
            "patent_count",
            "share_pct",
        )
    )


def technology_trends(tables: PatentTables) -> DataFrame:
    """Compute the patent count, share of classified patents and growth per subclass and year."""
    classes = tables.with_year(
        tables.unscoped("classifications").where("cpc_subclass IS NOT NULL")
    )
    previous_year_window = (
        Window.partitionBy("cpc_subclass").orderBy("year").rangeBetween(-1, -1)
    )
    count = col("count")
    previous_count = F.sum("count").over(previous_year_window)
    classified_total = F.sum("share").over(Window.partitionBy("year"))
    return distinct_counts(classes, ["year"], "cpc_subclass", "patent_id").select(
        "cpc_subclass",
        "year",
        count.alias("patent_count"),
        (100 * count / classified_total).alias("share_pct"),
        (100 * (count - previous_count) / previous_count).alias("growth_pct"),
    )


def patent_novelty(tables: PatentTables) -> DataFrame:
    """Count CPC group pairs, new pairs and their later reuse for each patent in the cohort years.

    A pair is new if it appears in no patent from an earlier year. This requires pre-cohort history,
    which only raw tables have. A patent's year is the minimum across all its rows.
    """
    history = tables.of_all_years()
    if history is None:
        raise InputError(
            "Novelty needs the patents before the cohort, which only raw tables have"
        )
    classes = history.with_year(
        tables.unscoped("classifications").where("cpc_group IS NOT NULL")
    )
    classes = materialize(
        classes.select("patent_id", "year", "cpc_group").distinct(), "classes"
    )

    # Skip pair generation for groups unique to one patent: their pairs are new and never reused.
    shared_groups = classes.groupBy("cpc_group").count().where("count > 1")
    shared_groups = materialize(
        skew_join(classes, shared_groups, "cpc_group", "left_semi"), "classes"
    )
    pairs = pairs_within(shared_groups, ["patent_id", "year"], "cpc_group").selectExpr(
        "patent_id", "year", "a.cpc_group AS a", "b.cpc_group AS b"
    )
    pair_stats = (
        pairs.groupBy("a", "b", "year")
        .count()
        .groupBy("a", "b")
        .agg(
            F.min("year").alias("first_year"),
            expr("sum(count) - min_by(count, year) AS later"),
        )
    )
    is_old = col("year") > col("first_year")
    patent_stats = (
        skew_join(pairs, pair_stats.where("later > 0"), ["a", "b"])
        .groupBy("patent_id")
        .agg(
            count_if(is_old).alias("old"),
            F.sum(when(~is_old, col("later"))).alias("uses"),
        )
    )
    pair_count = zeroifnull(expr("count * (count - 1) DIV 2"))
    return (
        history.patent_years.where(col("year") >= tables.options.min_grant_year)
        .join(classes.groupBy("patent_id").count(), "patent_id", "left")
        .join(patent_stats, "patent_id", "left")
        .select(
            "patent_id",
            "year",
            pair_count.alias("pair_count"),
            (pair_count - zeroifnull("old")).alias("new_pair_count"),
            zeroifnull("uses").alias("reuse_count"),
        )
    )


def country_specialisation(tables: PatentTables) -> DataFrame:
    """Compute revealed technological advantage: a subclass's national share / its global share."""
    counts = materialize(
        _join_patent_classes(tables, tables.country_links, "cpc_subclass")
        .groupBy("country", "cpc_subclass")
        .agg(F.count("*").alias("patent_count")),
        "country-classes",
    )
    total = F.sum("patent_count")
    national_share = col("patent_count") / total.over(Window.partitionBy("country"))
    global_share = (
        total.over(Window.partitionBy("cpc_subclass")) / counts.agg(total).scalar()
    )
    return counts.withColumn("advantage", national_share / global_share)


def find_similar_companies(
    tables: PatentTables, n: int, min_patents: int, recall: float = RECALL
) -> DataFrame:
    """Find each company's ``n`` nearest neighbours by cosine similarity of per-group patent counts.

    Only companies with at least ``min_patents`` classified patents are included. Similarity scores
    are exact, while the search is approximate and tuned to the target ``recall``.
    """
    portfolios = (
        company_class_counts(tables, "cpc_group")
        .where(col("classified_count") >= min_patents)
        .selectExpr("assignee_id AS owner", "cpc_group AS feature", "patents AS weight")
    )
    neighbours = NeighbourSearch.of(portfolios, n, recall).neighbours()
    return neighbours.toDF("assignee_id", "rival_id", "similarity")
