"""Inventor brokerage: the number of pairs of an inventor's co-inventors who share no patent.

This requires a triangle count per inventor, and a team of size n has about n^3 / 6 triangles.
Triangles within an inventor's largest team (``home``) are therefore computed from its size. Only
edges leaving that team are traversed, and inventors with identical teams are collapsed into one
weighted representative (``delegate``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    struct,
    try_divide,
    zeroifnull,
)

from grantbook.network.graph import InventorGraph
from grantbook.operators.joins import skew_join, union_all
from grantbook.operators.pairs import delegates_of, pairs_within, shared_features
from grantbook.sources.scratch import materialize


def compute_brokerage(graph: InventorGraph) -> DataFrame:
    """Count each inventor's co-inventors and their connected and unconnected pairs.

    ``closed_pairs`` share a patent and ``bridged_pairs`` do not. ``clustering`` is the local
    clustering coefficient, or null with fewer than two co-inventors. Counts are exact.
    """
    home_teams, delegate_memberships = delegates_of(graph.memberships, "team", "node")
    edges = materialize(_build_delegate_edges(delegate_memberships), "ties")
    external_edges = edges.where("is_outward")

    # Adjacency lists of weighted delegates. Intersection cost is bounded by the shorter list.
    adjacency = union_all(
        [
            _build_adjacency_rows("partners", edges, "delegate", "partner"),
            _build_adjacency_rows("outsiders", external_edges, "delegate", "partner"),
            _build_adjacency_rows("members", delegate_memberships, "group", "delegate"),
        ]
    )
    owner_pairs = union_all(
        external_edges.select(
            _owner_key(kind, owner_col).alias("a"),
            _owner_key("partners", "partner").alias("b"),
        )
        for kind, owner_col in (("members", "home"), ("outsiders", "delegate"))
    )
    overlaps = materialize(
        shared_features(
            owner_pairs.distinct(), materialize(adjacency, "lists"), ["item", "weight"]
        )
        .groupBy(expr("a.kind"), expr("a.id AS owner"), expr("b.id AS partner"))
        .agg(F.sum("weight").alias("known")),
        "overlaps",
    )

    def join_overlap_counts(df: DataFrame, kind: str, owner_col: str) -> DataFrame:
        counts = (
            overlaps.where(col("kind") == kind)
            .drop("kind")
            .toDF(owner_col, "partner", kind)
        )
        return skew_join(df, counts, [owner_col, "partner"], "left")

    # An external neighbor forms a triangle with every other home team member it is adjacent to.
    # Pairs of external neighbors are counted from both endpoints, so the sum is halved.
    doubled_pairs_sql = (
        "weight * (2 * (members - 1) + coalesce(outsiders, 0) + weight - 1)"
    )
    external_counts = (
        join_overlap_counts(
            join_overlap_counts(external_edges, "members", "home"),
            "outsiders",
            "delegate",
        )
        .groupBy("delegate")
        .agg(
            F.sum("weight").alias("outsiders"),
            expr(f"sum({doubled_pairs_sql}) DIV 2 AS closed"),
        )
    )
    node_metrics = skew_join(home_teams, external_counts, "delegate", "left").select(
        col("member").alias("node"),
        (col("size") - 1 + zeroifnull("outsiders")).alias("partners"),
        (_pair_count(col("size") - 1) + zeroifnull("closed")).alias("closed"),
    )
    degree = zeroifnull("partners")
    closed_pairs = zeroifnull("closed")
    return graph.inventors.join(node_metrics, "node", "left").select(
        "inventor_id",
        degree.alias("coinventor_count"),
        closed_pairs.alias("closed_pairs"),
        (_pair_count(degree) - closed_pairs).alias("bridged_pairs"),
        try_divide(closed_pairs, _pair_count(degree)).alias("clustering"),
    )


def _build_delegate_edges(delegate_memberships: DataFrame) -> DataFrame:
    """Build directed edges from each ``delegate`` to each ``partner``.

    ``weight`` is the partner's weight, and ``is_outward`` flags partners outside the home team.
    """
    pairs = pairs_within(delegate_memberships, ["group"], "delegate")
    return (
        pairs.selectExpr(
            "group", "inline(array((a AS one, b AS other), (b AS one, a AS other)))"
        )
        .groupBy(
            "one.delegate",
            "one.home",
            expr("other.delegate AS partner"),
            "other.weight",
        )
        .agg(expr("bool_and(group != one.home) AS is_outward"))
    )


def _owner_key(kind: str, owner_col: str) -> Column:
    return struct(lit(kind).alias("kind"), col(owner_col).alias("id"))


def _build_adjacency_rows(
    kind: str, df: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    return df.select(
        _owner_key(kind, owner_col).alias("owner"),
        col(item_col).alias("item"),
        "weight",
    )


def _pair_count(count: Column) -> Column:
    return shiftright(count * (count - 1), 1)
