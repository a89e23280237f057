"""Connected components and community detection on the co-inventor network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, struct

from grantbook.network.graph import InventorGraph
from grantbook.operators.components import connected_components
from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import IterationCheckpoint, materialize, temporary_copy

# Multiplier for cross-community votes. A community merges into another once its votes for that
# community outweigh a quarter of its internal votes.
EXTERNAL_WEIGHT = 4


def components(graph: InventorGraph) -> DataFrame:
    """Return each inventor's connected component ID (its smallest inventor ID) and size."""
    # A star per team gives the same connectivity as an edge between every pair of members.
    min_nodes = graph.memberships.groupBy("team").agg(F.min("node").alias("b"))
    edges = skew_join(graph.memberships, min_nodes, "team").selectExpr("node AS a", "b")
    return graph.name_groups(connected_components(edges), "component")


def communities(graph: InventorGraph, merge_rounds: int = 2) -> DataFrame:
    """Return each inventor's community ID (its smallest inventor ID) and size.

    Uses label propagation (Raghavan, Albert and Kumara 2007) between inventors and patents: each
    patent takes the most common label among its inventors, and each inventor takes the weighted
    mode of their patents' labels. This alone splits a research team into several cliques, so whole
    communities are merged by the same vote between two propagation steps. Small teams have more
    weight, so one large patent does not merge all of its inventors. The result is deterministic.
    """
    with IterationCheckpoint() as checkpoint:
        initial_labels = graph.inventors.selectExpr("node", "node AS community")
        labels = checkpoint.write(_propagate_labels(graph, initial_labels))
        for _ in range(merge_rounds):
            with temporary_copy(_select_merge_candidates(graph, labels)) as candidates:
                labels = checkpoint.write(_merge_communities(labels, candidates))
        labels = materialize(_propagate_labels(graph, labels), "communities")
    return graph.name_groups(labels, "community")


def _propagate_labels(graph: InventorGraph, labels: DataFrame) -> DataFrame:
    new_labels = _weighted_mode(
        _build_weighted_votes(graph, labels), "node", "choice", col("weight")
    )
    return new_labels.toDF("node", "community")


def _select_merge_candidates(graph: InventorGraph, labels: DataFrame) -> DataFrame:
    weight = expr(f"IF(choice = community, weight, weight * {EXTERNAL_WEIGHT})")
    return _weighted_mode(
        _build_weighted_votes(graph, labels), "community", "choice", weight
    )


def _merge_communities(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    # The target may also be merging: follow it one hop, or use the smaller label if it points back.
    targets = candidates.join(candidates.toDF("choice", "onward"), "choice").selectExpr(
        "community",
        "IF(onward = community, least(community, choice), onward) AS target",
    )
    return labels.join(targets, "community").selectExpr("node", "target AS community")


def _build_weighted_votes(graph: InventorGraph, labels: DataFrame) -> DataFrame:
    """Add the node's ``community``, team's label (``choice``) and ``weight`` to each membership."""
    members = graph.memberships.join(labels, "node")
    team_labels = _weighted_mode(members, "team", "community", lit(1)).toDF(
        "team", "choice"
    )
    # Integer weights make the sums independent of aggregation order.
    return skew_join(members, team_labels, "team").withColumn(
        "weight", ceil(1e6 / col("size"))
    )


def _weighted_mode(
    df: DataFrame, key: str, value_col: str, weight: Column
) -> DataFrame:
    """Return the weighted mode of ``value_col`` per ``key``, breaking ties by smallest value."""
    mode = F.min(struct(-col("votes"), value_col))[value_col]
    weight_totals = df.groupBy(key, value_col).agg(F.sum(weight).alias("votes"))
    return weight_totals.groupBy(key).agg(mode.alias(value_col))
