"""Co-inventor edges and link prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
)

from grantbook.network.graph import assign_ordered_ids
from grantbook.operators.joins import skew_join
from grantbook.operators.pairs import group_set_id, pairs_within
from grantbook.operators.ranking import descending_sort_keys, top_rows_per_group
from grantbook.operators.sequences import OrderedGroups
from grantbook.sources.scratch import materialize

# Intermediate nodes are grouped by their teams larger than this size. Affects performance only.
SMALL_TEAM = 16


def build_coinventor_edges(dated_links: DataFrame) -> DataFrame:
    """Build one edge per co-inventor pair from distinct patent, year and inventor rows.

    A patent with n inventors adds 1/(n-1) to the ``strength`` of each of its edges (Newman 2001).
    ``largest_team`` holds the team size and ID of the pair's largest shared patent, and ``close``
    flags pairs that share a small team. ``dated_links`` is scanned more than once.
    """
    return (
        pairs_within(dated_links, ["patent_id", "year"], "inventor_id")
        .groupBy(
            expr("a.inventor_id AS inventor_a"), expr("b.inventor_id AS inventor_b")
        )
        .agg(
            count("*").alias("shared_patents"),
            F.sum(1 / (col("group_size") - 1)).alias("strength"),
            F.min("year").alias("first_year"),
            F.max(struct("group_size", "patent_id")).alias("largest_team"),
            (F.min("group_size") <= SMALL_TEAM).alias("close"),
        )
    )


def recommend_partners(dated_links: DataFrame, n: int) -> DataFrame:
    """Return each inventor's top ``n`` two-hop neighbors, excluding existing co-inventors.

    A path's score is the product of its two edge strengths, and candidates are ranked by their
    best path. There are many paths per inventor, so they are built on numeric IDs, which are much
    cheaper to shuffle than strings.
    """
    links = materialize(dated_links, "links")
    ids = links.select(col("inventor_id").alias("id")).distinct()
    id_mapping = assign_ordered_ids(ids, "id", "number")
    recommendations = _rank_candidates(_map_column(links, "inventor_id", id_mapping), n)
    for column in ("candidate_id", "inventor_id"):
        recommendations = _map_column(
            recommendations, column, id_mapping.select("number", "id")
        )
    return recommendations


def _map_column(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using a two-column (key, value) lookup table."""
    joined = skew_join(df, lookup.toDF(column, "_translation"), column)
    return joined.withColumn(column, col("_translation")).drop("_translation")


def _rank_candidates(dated_links: DataFrame, n: int) -> DataFrame:
    neighbors = rank_neighbors(dated_links)
    pair_keys = ["inventor_id", "candidate_id"]
    scores = (
        generate_candidate_paths(neighbors, n)
        .groupBy(pair_keys)
        .agg(F.max("score").alias("score"))
        .join(
            neighbors.select("host", "guest").toDF(*pair_keys), pair_keys, "left_anti"
        )
    )
    top_candidates = top_rows_per_group(
        scores, ["inventor_id"], n, descending_sort_keys("score", "candidate_id")
    )
    return top_candidates.select(
        "inventor_id", col("position").cast("int"), "candidate_id"
    )


def generate_candidate_paths(neighbors: DataFrame, n: int) -> DataFrame:
    """Generate a pruned set of two-hop paths that covers each inventor's top ``n`` candidates.

    Paths run from an inventor through an intermediate node (``host``) to a candidate:

    * For an inventor of degree d, only the host's d + n strongest neighbors are needed.
    * Members of the host's largest team are already adjacent, so paths between them are skipped.
    * Hosts in the same large teams yield equivalent paths through them, so one representative is
      used. The others are used only if they share a small team with the inventor or the candidate.
    """
    list_sizes = neighbors.groupBy("host", "list").agg(count("*").alias("length"))
    degrees = list_sizes.groupBy(col("host").alias("guest")).agg(
        F.sum("length").alias("known")
    )
    first_hops = (
        skew_join(neighbors.withColumnRenamed("list", "tie"), list_sizes, "host")
        .where(
            "NOT (tie.insider AND list.insider) AND (speaks OR tie.close OR list.close)"
        )
        .transform(skew_join, degrees, "guest")
        .withColumn(
            "place", explode(sequence(lit(1), least("length", col("known") + n)))
        )
        .selectExpr(
            "host", "list", "place", "guest AS inventor_id", "strength AS first_tie"
        )
    )
    return (
        first_hops.join(neighbors, ["host", "list", "place"])
        .where("inventor_id != guest")
        .selectExpr(
            "inventor_id", "guest AS candidate_id", "first_tie * strength AS score"
        )
    )


def rank_neighbors(dated_links: DataFrame) -> DataFrame:
    """Rank the neighbors (``guest``) of each inventor (``host``) by descending edge strength.

    ``place`` is the rank within a ``list``, which groups the host's edges by ``close`` and by
    whether the neighbor is in the host's largest team (``insider``). ``speaks`` flags the
    representative (smallest ID) among hosts with the same set of large teams.
    """
    links = materialize(dated_links, "links")
    both_directions = expr(
        "inline(array(named_struct('host', inventor_a, 'guest', inventor_b),"
        " named_struct('host', inventor_b, 'guest', inventor_a)))"
    )
    # Round so that equal strengths compare equal regardless of floating-point summation order.
    strength = F.round("strength", 9).alias("strength")
    edges = build_coinventor_edges(links).select(
        both_directions, strength, "largest_team", "close"
    )
    directed_edges = materialize(edges, "ties")
    largest_teams = directed_edges.groupBy("host").agg(
        F.max("largest_team").alias("home")
    )
    neighbors = skew_join(
        directed_edges,
        largest_teams.join(_select_group_representatives(links), "host", "left"),
        "host",
    ).selectExpr(
        "host",
        "guest",
        "strength",
        "speaks",
        "(largest_team = home AS insider, close) AS list",
    )
    sort_keys = [-col("strength"), "guest"]
    ranked = OrderedGroups.of(neighbors, ["host", "list"], sort_keys).numbered("place")
    return materialize(ranked.rows, "contacts")


def _select_group_representatives(links: DataFrame) -> DataFrame:
    large_teams = links.groupBy("patent_id").count().where(col("count") > SMALL_TEAM)
    return (
        skew_join(links, large_teams, "patent_id", "left_semi")
        .groupBy("inventor_id")
        .agg(*group_set_id("patent_id"))
        .groupBy("set_0", "set_1")
        .agg(F.min("inventor_id").alias("host"))
        .select("host", lit(True).alias("speaks"))
    )
