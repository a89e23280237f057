"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
replaces every node with the smallest hash among itself and its neighbors. This shrinks any graph
by a constant factor on average, so even a long chain takes a logarithmic number of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import (
    IterationCheckpoint,
    TemporaryTables,
    materialize,
    temporary_copy,
)

# Pointer-jumping steps per pass. Following each target to its own target merges more nodes.
POINTER_JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with an opaque ``component`` ID.

    ``edges`` has two ``bigint`` columns ``a`` and ``b``. On single 64-bit values ``xxhash64`` is a
    permutation, so there are no hash collisions between nodes.
    """
    with TemporaryTables(
        edges.sparkSession
    ) as temp_tables, IterationCheckpoint() as checkpoint:
        edges, num_edges = checkpoint.write_counted(_simplify_edges(edges))
        merge_maps = [_find_merge_targets(edges, temp_tables)]
        while num_edges:
            for endpoint in ("a", "b"):
                joined = skew_join(
                    edges, merge_maps[-1].withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.withColumn(endpoint, col("target")).drop("target")
            edges, num_edges = checkpoint.write_counted(_simplify_edges(edges))
            if num_edges:
                merge_maps.append(_find_merge_targets(edges, temp_tables))
        return materialize(_resolve_component_labels(merge_maps), "components")


def _resolve_component_labels(merge_maps: list[DataFrame]) -> DataFrame:
    """Label each component by the pass that contracted it to a single node and that node's ID."""
    labels = None
    for pass_index, merge_map in reversed(list(enumerate(merge_maps))):
        component = struct(lit(pass_index).alias("pass"), "target")
        if labels is not None:
            merge_map = skew_join(
                merge_map, labels.toDF("target", "later"), "target", "left"
            )
            component = coalesce("later", component)
        labels = merge_map.select("node", component.alias("component"))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.where("a != b").distinct()


def _find_merge_targets(edges: DataFrame, temp_tables: TemporaryTables) -> DataFrame:
    """Map each ``node`` to its merge ``target``, the hash of a node in the same component."""
    min_hash = least(xxhash64("a"), xxhash64("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_hash.alias("target")
    )
    with temporary_copy(
        endpoints.groupBy("node").agg(F.min("target").alias("target"))
    ) as targets:
        next_targets = targets.selectExpr(
            "xxhash64(node) AS target", "target AS onward"
        )
        for _ in range(POINTER_JUMPS):
            targets = targets.join(next_targets, "target").selectExpr(
                "node", "onward AS target"
            )
        return temp_tables.write(targets, "targets")
