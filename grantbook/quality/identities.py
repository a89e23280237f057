"""Entity resolution: name variants per id, and likely duplicate company and inventor ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    right,
    sequence,
    xxhash64,
)

from grantbook.functions.text import ascii_lower, words
from grantbook.operators.components import connected_components
from grantbook.operators.counting import most_common
from grantbook.operators.joins import semi_join, skew_join, union_all
from grantbook.operators.pairs import pairs_between, pairs_within, shared_features
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables

# Legal-form tokens are ignored in name matching because they do not identify a company.
LEGAL_FORMS = ("inc", "corp", "corporation", "co", "ltd", "llc", "gmbh", "ag", "kk")

# Each string generates at most twice this many wildcard patterns, regardless of its length.
MAX_WILDCARDS = 64

# Inventors with more (name, company) combinations than this are blocked on name only.
MAX_NAME_COMPANY_COMBINATIONS = 10_000


def _summarize_name_variants(mentions: DataFrame, id_column: str) -> DataFrame:
    names = mentions.select(
        col(id_column).alias("entity_id"), "name", "patent_id"
    ).dropna()
    return most_common(names, ["entity_id"], "name", "patent_id").select(
        "entity_id",
        col("value_count").alias("variant_count"),
        col("total_count").alias("patent_count"),
        col("name").alias("preferred_name"),
        col("top_count").alias("preferred_count"),
    )


def name_variants(tables: PatentTables) -> DataFrame:
    """Count name variants per inventor and company id, and pick the one on the most patents."""
    variants_by_entity = {
        "inventor": _summarize_name_variants(
            tables.with_repeats("inventors"), "inventor_id"
        ),
        "company": _summarize_name_variants(
            tables.with_repeats("companies"), "assignee_id"
        ),
    }
    return union_all(
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in variants_by_entity.items()
    )


def company_name_key(name: Column | str) -> Column:
    """Normalize a company name: fold ASCII case and strip punctuation, spaces and legal forms."""
    return array_join(F.filter(words(name), lambda word: ~word.isin(*LEGAL_FORMS)), "")


def _name_keys(tables: PatentTables) -> DataFrame:
    """Return each company's ``id`` and normalized preferred name (``text``), if non-empty."""
    keys = _summarize_name_variants(
        tables.with_repeats("companies"), "assignee_id"
    ).select(
        col("entity_id").alias("id"), company_name_key("preferred_name").alias("text")
    )
    return materialize(keys, "name-keys").where("text != ''")


def find_one_edit_pairs(df: DataFrame) -> DataFrame:
    """Return the pairs ``text_a < text_b`` of distinct ``text`` values at edit distance 1.

    Wildcard patterns serve as blocking keys, with the wildcard replacing a character or inserted
    between two. Two strings share a pattern if and only if they are one edit apart, so the
    self-join yields few false positives. Long strings use fewer, wider wildcards that still cover
    every position, which keeps the cost linear in string length.
    """
    text = col("text")
    prefix_len = col("cut")
    base_len = col("kept")
    extra_width = floor(base_len / MAX_WILDCARDS).cast("int")
    pattern = xxhash64(
        base_len,
        prefix_len,
        left(text, prefix_len),
        right(text, base_len - prefix_len - extra_width),
    )
    patterns = (
        df.select("text", explode(array(length(text), length(text) - 1)).alias("kept"))
        .withColumn("cut", explode(sequence(lit(0), base_len, extra_width + 1)))
        .select(pattern.alias("pattern"), "text")
    )
    return (
        pairs_within(materialize(patterns, "patterns"), ["pattern"], "text")
        .select(col("a.text").alias("text_a"), col("b.text").alias("text_b"))
        .distinct()
        .where(levenshtein("text_a", "text_b", threshold=1) == 1)
    )


def company_name_matches(tables: PatentTables) -> DataFrame:
    """Return company id pairs whose normalized preferred names are at edit distance 0 or 1."""
    keys = _name_keys(tables)
    exact = pairs_within(keys, ["text"], "id").selectExpr(
        "a.id AS a", "b.id AS b", "0 AS distance"
    )
    key_pairs = find_one_edit_pairs(keys.select("text").distinct())
    left_df = materialize(
        skew_join(keys.toDF("a", "text_a"), key_pairs, "text_a"), "close-names"
    )
    fuzzy = pairs_between(left_df, keys.toDF("b", "text_b"), ["text_b"])
    return exact.unionByName(fuzzy.selectExpr("a", "b", "1 AS distance")).select(
        least("a", "b").alias("assignee_a"),
        greatest("a", "b").alias("assignee_b"),
        "distance",
    )


def company_groups(tables: PatentTables) -> DataFrame:
    """Group company ids into connected components of exact and fuzzy name matches.

    ``group_id`` is the smallest id in the group. ``group_patents`` counts its distinct patents.
    """
    links = materialize(tables.company_links, "links")
    companies = materialize(
        links.groupBy("assignee_id")
        .agg(count("*").alias("patent_count"))
        .withColumn("node", monotonically_increasing_id()),
        "companies",
    )
    # Link ids with the same key to one representative to avoid a pair explosion on common names.
    nodes = (
        _name_keys(tables)
        .withColumnRenamed("id", "assignee_id")
        .join(companies, "assignee_id")
    )
    representatives = materialize(
        nodes.groupBy("text").agg(F.min("node").alias("b")), "bearers"
    )
    exact_edges = nodes.join(representatives, "text").selectExpr("node AS a", "b")
    fuzzy_edges = (
        find_one_edit_pairs(representatives.select("text"))
        .join(representatives.toDF("text_a", "a"), "text_a")
        .join(representatives.toDF("text_b", "b"), "text_b")
    )
    components = connected_components(exact_edges.union(fuzzy_edges.select("a", "b")))
    members = companies.join(components, "node", "left")
    groups = (
        links.join(members.where("component IS NOT NULL"), "assignee_id")
        .groupBy("component")
        .agg(
            F.min("assignee_id").alias("id"),
            countDistinct("patent_id").alias("patents"),
        )
    )
    return skew_join(members, groups, "component", "left").selectExpr(
        "assignee_id",
        "patent_count",
        "coalesce(id, assignee_id) AS group_id",
        "coalesce(patents, patent_count) AS group_patents",
    )


def split_inventor_ids(
    tables: PatentTables, max_combinations: int = MAX_NAME_COMPANY_COMBINATIONS
) -> DataFrame:
    """Return pairs of inventor ids that share a name and a company but no patents."""
    features = materialize(_inventor_features(tables), "inventor-features")
    counts = {
        kind: count_if(col("kind") == kind) for kind in ("name", "company", "patent")
    }
    return (
        shared_features(
            _find_same_name_pairs(features, max_combinations),
            features,
            ["kind", "value"],
        )
        .groupBy(col("a").alias("inventor_a"), col("b").alias("inventor_b"))
        .agg(
            counts["name"].alias("shared_names"),
            counts["company"].alias("shared_companies"),
            counts["patent"].alias("shared_patents"),
        )
        .where("shared_companies > 0 AND shared_patents = 0")
        .drop("shared_patents")
    )


def _inventor_features(tables: PatentTables) -> DataFrame:
    """Return the shared names, companies and patents of inventors with a non-unique name."""
    mentions = materialize(
        tables.scoped(tables.identified("inventors")).select(
            col("inventor_id").alias("owner"),
            ascii_lower("name").alias("name"),
            "patent_id",
        ),
        "mentions",
    )
    names = mentions.select("owner", "name").dropna().distinct()
    names = skew_join(
        names, names.groupBy("name").count().where("count > 1"), "name", "left_semi"
    )
    patents = (
        semi_join(mentions, names, "owner").select("owner", "patent_id").distinct()
    )
    assignees = (
        tables.identified("companies").select("patent_id", "assignee_id").distinct()
    )
    return union_all(
        [
            names.selectExpr("owner", "'name' AS kind", "name AS value"),
            patents.selectExpr("owner", "'patent' AS kind", "patent_id AS value"),
            patents.join(assignees, "patent_id")
            .selectExpr("owner", "'company' AS kind", "assignee_id AS value")
            .distinct(),
        ]
    )


def _find_same_name_pairs(features: DataFrame, max_combinations: int) -> DataFrame:
    """Return same-name candidate pairs ``a < b``, including all that also share a company.

    Blocking on (name, company) limits the number of pairs for common names. Ids with more than
    ``max_combinations`` (name, company) combinations fall back to blocking on name only.
    """
    names = features.where("kind = 'name'").selectExpr("owner", "value AS name")
    companies = features.where("kind = 'company'").selectExpr(
        "owner", "value AS company"
    )
    skewed_ids = (
        features.groupBy("owner")
        .agg(
            expr("count_if(kind = 'name') * count_if(kind = 'company') AS combinations")
        )
        .where(col("combinations") > max_combinations)
    )
    combinations = skew_join(names, skewed_ids, "owner", "left_anti").join(
        companies, "owner"
    )
    pairs = pairs_within(
        materialize(combinations, "combinations"), ["name", "company"], "owner"
    )
    skewed_id_names = materialize(
        skew_join(names, skewed_ids, "owner", "left_semi"), "names"
    )
    fallback_pairs = (
        pairs_between(
            skewed_id_names, names.withColumnRenamed("owner", "namesake"), ["name"]
        )
        .where("owner != namesake")
        .selectExpr("least(owner, namesake) AS a", "greatest(owner, namesake) AS b")
    )
    return (
        pairs.selectExpr("a.owner AS a", "b.owner AS b")
        .unionByName(fallback_pairs)
        .distinct()
    )
