"""The co-inventor network, stored as a bipartite graph of inventors and patent teams.

A team of n inventors has n memberships but n(n-1)/2 pairs. The algorithms pass messages from
inventors to teams and back, so their cost is linear in the memberships regardless of team size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import materialize


def assign_ordered_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add a 64-bit surrogate key ``id_col`` with the same sort order as the unique ``key``.

    The result is materialized because recomputing it could assign different IDs.
    """
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    return materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id()), id_col
    )


@dataclass(frozen=True)
class InventorGraph:
    """Inventors and teams keyed by 64-bit IDs, which are much cheaper to shuffle than strings.

    Attributes:
        inventors: ``inventor_id``, ``patent_count`` and ``node``. Node IDs have the same sort
            order as inventor IDs.
        memberships: ``team``, its ``size`` and ``node``, for teams with at least two members.
    """

    inventors: DataFrame
    memberships: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> InventorGraph:
        """Build the graph from distinct pairs of ``patent_id`` and non-null ``inventor_id``."""
        links = materialize(links, "links")
        patent_counts = links.groupBy("inventor_id").agg(
            count("*").alias("patent_count")
        )
        inventors = assign_ordered_ids(patent_counts, "inventor_id", "node")
        team_sizes = (
            links.groupBy("patent_id").agg(count("*").alias("size")).where("size > 1")
        )
        teams = materialize(
            team_sizes.withColumn("team", monotonically_increasing_id()), "teams"
        )
        memberships = links.join(teams, "patent_id").join(inventors, "inventor_id")
        return cls(
            inventors,
            materialize(memberships.select("team", "size", "node"), "members"),
        )

    def name_groups(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return each ``inventor_id`` with its group's ``<label_col>_id`` and ``<label_col>_size``.

        ``labels`` maps nodes to an opaque label in ``label_col``. Each group is identified by its
        smallest inventor ID. Unlabeled inventors form singleton groups.
        """
        labeled = self.inventors.join(labels, "node")
        groups = labeled.groupBy(label_col).agg(
            F.min("inventor_id").alias(f"{label_col}_id"),
            count("*").alias(f"{label_col}_size"),
        )
        grouped = skew_join(labeled, groups, label_col).select(
            "inventor_id", *groups.columns[1:]
        )
        singletons = self.inventors.join(labels, "node", "left_anti")
        return grouped.union(
            singletons.select("inventor_id", "inventor_id", lit(1).cast("long"))
        )
