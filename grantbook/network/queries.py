"""Co-inventor network queries over ``data_dir``, a directory of raw or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantbook.network import brokerage, groups, influence, ties
from grantbook.network.graph import InventorGraph
from grantbook.sources.scratch import materialize
from grantbook.tables import open_tables


def _load_graph(spark: SparkSession, data_dir: str) -> InventorGraph:
    return InventorGraph.of(open_tables(spark, data_dir).inventor_links)


def coinventor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of inventors who share a patent, with their collaboration strength."""
    links = open_tables(spark, data_dir).dated_links("inventors")
    return ties.build_coinventor_edges(materialize(links, "links")).drop(
        "largest_team", "close"
    )


def coinventor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inventor to a connected component of the co-inventor network."""
    return groups.components(_load_graph(spark, data_dir))


def inventor_communities(
    spark: SparkSession, data_dir: str, merges: int = 2
) -> DataFrame:
    """Detect research teams as densely connected communities of co-inventors."""
    return groups.communities(_load_graph(spark, data_dir), merges)


def inventor_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score inventors by PageRank centrality in the co-inventor network."""
    return influence.pagerank(_load_graph(spark, data_dir), iterations, damping)


def inventor_brokerage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of each inventor's co-inventors that do and do not share a patent."""
    return brokerage.compute_brokerage(_load_graph(spark, data_dir))


def collaboration_distance(
    spark: SparkSession, data_dir: str, leaders: int = 10
) -> DataFrame:
    """Compute each inventor's distance in hops to the nearest of the most prolific inventors."""
    return influence.distance_to_leaders(_load_graph(spark, data_dir), leaders)


def recommend_collaborators(
    spark: SparkSession, data_dir: str, n: int = 5, last_known_year: int = 2022
) -> DataFrame:
    """Recommend new collaborators for each inventor using patents through ``last_known_year``."""
    links = open_tables(spark, data_dir).dated_links("inventors")
    return ties.recommend_partners(links.where(col("year") <= last_known_year), n)
