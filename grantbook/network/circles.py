"""Bucketed graph layout for iterative message-passing algorithms.

Inventors often collaborate repeatedly, so teams with the same most prolific member are co-located
in a group called a ``circle``. An inventor sends and receives one message per circle, regardless of
how many of its teams they belong to. Only these messages are shuffled.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    struct,
    when,
)

from grantbook.operators.joins import skew_join
from grantbook.operators.portions import tasks_for
from grantbook.session import unless_set
from grantbook.sources.bucketed import BucketSpec
from grantbook.sources.scratch import TemporaryTables

# Inventors with more teams than this are not used as circle keys. Affects performance only.
MAX_TEAMS = 1000

# Allows data co-partitioned by circle to be joined on (circle, node) without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketedMemberships:
    """Team memberships stored in ``buckets`` hash buckets.

    Attributes:
        members: ``circle``, ``team`` and ``node``, bucketed by circle.
        seats: Distinct ``node`` and ``circle`` pairs, bucketed by node. ``ties`` is the node's
            weighted degree across all circles, counting each co-inventor once per shared patent.
    """

    members: DataFrame
    seats: DataFrame
    buckets: int

    def exchange(
        self,
        states: DataFrame,
        message: Column,
        self_message_fn: Callable[[Column], Column],
        agg_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Send ``message`` from each node in ``states`` to all members of each of its teams.

        For each team message, the node also sends ``self_message_fn(message)`` to itself. Returns
        each receiving ``node`` with its messages aggregated by ``agg_fn`` into ``reply``.
        """
        senders = self.seats.join(states.hint("shuffle_hash"), "node")
        messages = self._by(
            "circle", senders.select("circle", "node", message.alias("reply"))
        )
        self_message = struct(
            expr("-1 - node AS team"), self_message_fn(col("reply")).alias("reply")
        )
        reply_agg = agg_fn("reply").alias("reply")
        team_replies = (
            self.members.join(messages.hint("shuffle_hash"), ["circle", "node"])
            .select("circle", inline(array(struct("team", "reply"), self_message)))
            .groupBy("circle", "team")
            .agg(reply_agg)
        )
        circle_replies = (
            self.members.join(
                team_replies.hint("shuffle_hash"), ["circle", "team"], "right"
            )
            .groupBy("circle", coalesce("node", -1 - col("team")).alias("node"))
            .agg(reply_agg)
        )
        return self._by("node", circle_replies).groupBy("node").agg(reply_agg)

    def _by(self, partition_key: str, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, partition_key)


@contextlib.contextmanager
def circles_of(memberships: DataFrame) -> Iterator[BucketedMemberships]:
    """Bucket distinct ``team``, ``size`` and ``node`` rows for the duration of a ``with`` block."""
    spark = memberships.sparkSession
    num_buckets = tasks_for(spark, memberships.count())
    with TemporaryTables(spark) as temp_tables, unless_set(
        spark, _COPARTITIONED_JOIN_CONF
    ):

        def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
            bucket_spec = BucketSpec([key], num_buckets)
            path = temp_tables.path(key)
            bucket_spec.write(df.repartition(num_buckets, key), path)
            return bucket_spec.read(spark, path, df.schema.toDDL())

        node_stats = temp_tables.write(
            memberships.groupBy("node").agg(
                count("*").alias("teams"), F.sum(col("size") - 1).alias("ties")
            )
        )
        hub_node = F.max(when(col("teams") <= MAX_TEAMS, struct("teams", "node")))[
            "node"
        ]
        team_circles = (
            skew_join(memberships, node_stats, "node")
            .groupBy("team")
            .agg(coalesce(hub_node, -1 - col("team")).alias("circle"))
        )
        members = materialize_bucketed(
            skew_join(memberships.drop("size"), team_circles, "team"), "circle"
        )
        node_circles = skew_join(
            members.select("circle", "node").distinct(),
            node_stats.drop("teams"),
            "node",
        )
        yield BucketedMemberships(
            members, materialize_bucketed(node_circles, "node"), num_buckets
        )
