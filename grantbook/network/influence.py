"""PageRank centrality and shortest-path distances in the co-inventor network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    negative,
    zeroifnull,
)

from grantbook.network.circles import circles_of
from grantbook.network.graph import InventorGraph
from grantbook.operators.joins import skew_join, union_all
from grantbook.operators.pairs import partner_counts
from grantbook.operators.ranking import descending_sort_keys, top_rows
from grantbook.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_counted,
)

# Iterations per Spark query. State is checkpointed between queries to keep plans short and
# limit recomputation after an executor is lost.
STEPS_PER_QUERY = 4


def pagerank(graph: InventorGraph, iterations: int, damping: float) -> DataFrame:
    """Compute each inventor's ``coinventor_count`` and PageRank ``score``.

    Edges are weighted by shared patents. An inventor contributes equally to every co-inventor on
    every patent, so contributions are summed once per team and each member receives the total minus
    their own. Isolated inventors (dangling nodes) distribute their score uniformly over all nodes;
    they all have the same score, which is tracked as a scalar.
    """
    linked_nodes, num_linked = materialize_counted(
        graph.memberships.select("node").distinct(), "nodes"
    )
    num_nodes = max(graph.inventors.count(), 1)
    base_score = 1 / num_nodes
    scores = linked_nodes.select("node", lit(base_score).alias("score"))
    with circles_of(graph.memberships) as bucketed, IterationCheckpoint() as checkpoint:
        for step in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * base_score * (num_nodes - num_linked)
            ) / num_nodes
            contributions = bucketed.exchange(
                scores, expr("score / ties"), negative, F.sum
            )
            scores = contributions.select(
                "node", (base_score + damping * col("reply")).alias("score")
            )
            if step % STEPS_PER_QUERY == 0 and step < iterations:
                scores = checkpoint.write(scores)
        scores = materialize(scores, "scores")
    return (
        graph.inventors.join(scores, "node", "left")
        .join(partner_counts(graph.memberships, "team", "node"), "node", "left")
        .select(
            "inventor_id",
            zeroifnull("partners").alias("coinventor_count"),
            coalesce("score", lit(base_score)).alias("score"),
        )
    )


def distance_to_leaders(graph: InventorGraph, leaders: int) -> DataFrame:
    """Compute each inventor's minimum ``hops`` to any of the ``leaders`` most prolific inventors.

    ``leader_id`` is the nearest leader, with ties broken by smallest ID. Both columns are null if
    no leader is reachable. Uses multi-source breadth-first search. Each path is encoded as
    ``hops * leaders + leader_index``, so paths sort by length and then by leader.
    """
    top_inventors = top_rows(
        graph.inventors, leaders, descending_sort_keys("patent_count", "node")
    ).drop("position")
    sources = materialize(
        top_rows(top_inventors, leaders, [col("node")]).selectExpr(
            "node", "position - 1 AS route", "inventor_id AS leader_id"
        ),
        "leaders",
    )
    visited_batches = [sources.select("node", "route")]
    depth = 0
    has_new_nodes = True
    next_route = col("route") + leaders
    with circles_of(graph.memberships) as bucketed:
        while has_new_nodes:
            reached = visited_batches[-1].where(col("route") >= depth * leaders)
            for _ in range(STEPS_PER_QUERY):
                messages = bucketed.exchange(
                    reached, next_route, lambda route: route - leaders, F.min
                )
                reached = messages.toDF("node", "route")
            # Any node revisited within STEPS_PER_QUERY hops is in one of the last two batches.
            new_nodes = reached.join(
                union_all(visited_batches[-2:]), "node", "left_anti"
            )
            batch, has_new_nodes = materialize_counted(new_nodes, "shell")
            visited_batches.append(batch)
            depth += STEPS_PER_QUERY

    routes = union_all(visited_batches).select(
        "node",
        floor(col("route") / leaders).cast("int").alias("hops"),
        (col("route") % leaders).alias("route"),
    )
    distances = routes.join(broadcast(sources.drop("node")), "route")
    return graph.inventors.join(distances, "node", "left").select(
        "inventor_id", "hops", "leader_id"
    )
