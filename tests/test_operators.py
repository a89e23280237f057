"""Compare the skew-resistant operators with standard window functions and brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    dense_rank,
    desc,
    lag,
    lead,
    ntile,
    rank,
    row_number,
    sort_array,
)

from grantbook.operators.components import connected_components
from grantbook.operators.counting import find_duplicate_rows
from grantbook.operators.ranking import ntile_from_position, ranked
from grantbook.operators.sequences import SLICE, OrderedGroups
from tests.support import assert_same_rows, frame

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_ordered_groups_match_window_functions_and_split_hot_key(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, None, "a", "b", "x", "y"]
    rows = [(rng.choice(keys), time, rng.choice([None, 1, 2])) for time in range(600)]
    events = frame(spark, rows, "key STRING, time INT, value INT")
    # This filter leaves some slices in the middle of the hot key's range empty.
    predicate = ~(col("key").eqNullSafe("hot") & col("time").between(100, 500))

    sequences = OrderedGroups.of(events, ["key"], ["time"])
    assert (
        max(row["count"] for row in sequences.sliced.groupBy(SLICE).count().collect())
        < 150
    )
    actual = (
        sequences.where(predicate)
        .with_previous("before", "value")
        .with_next("after", "value")
    )

    window = Window.partitionBy("key").orderBy("time")
    expected = events.where(predicate).select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        row_number().over(window),
    )
    assert_same_rows(actual.numbered("place").rows, expected)


@pytest.mark.parametrize("n", [None, 25])
def test_ranks_match_window_functions(spark, n):
    rng = random.Random(2)
    ids = [None, *(f"id{i}" for i in range(136))]
    values = rng.choices([1, 1, 1, 2, 3, 9], k=len(ids))
    counts = frame(spark, zip(ids, values), "id STRING, n LONG")
    rank_window = Window.orderBy(desc("n"))
    tiebreak_window = Window.orderBy(desc("n"), asc_nulls_last("id"))
    expected = counts.select(
        "id",
        row_number().over(tiebreak_window).alias("position"),
        rank().over(rank_window),
        dense_rank().over(rank_window),
        ntile(10).over(tiebreak_window),
    ).where(col("position") <= (n or len(ids)))
    actual = ranked(counts, "n", "id", buckets=10, n=n)
    assert_same_rows(
        actual.select("id", "position", "rank", "dense_rank", "bucket"), expected
    )


@pytest.mark.parametrize("buckets", [1, 4, 10])
def test_buckets_match_ntile_for_every_total(spark, buckets):
    df = spark.range(1, 130).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS position"
    )
    comparison = df.select(
        ntile(buckets)
        .over(Window.partitionBy("total").orderBy("position"))
        .alias("expected"),
        ntile_from_position(col("position"), col("total"), buckets).alias("actual"),
    )
    assert comparison.where("expected IS DISTINCT FROM actual").isEmpty()


def test_find_duplicate_rows_returns_all_but_first_row_per_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(5), i % 7) for i in range(200)]
    min_by_key = {
        key: min(order for k, order, _ in rows if k == key) for key, _, _ in rows
    }
    expected = Counter(row[:2] for row in rows) - Counter(min_by_key.items())
    salted_df = frame(spark, rows, "key STRING, at INT, lane INT")
    actual = find_duplicate_rows(salted_df, ["key"], ["at"], "lane")
    assert_same_rows(actual.drop("lane"), expected.elements())


@pytest.fixture(scope="module")
def teams():
    rng = random.Random(4)
    members = [rng.sample(range(90), size) for size in (1, 1, 2, 2, 3, 4, 5, 9, 40, 40)]
    return dict(enumerate([*members, members[-1]]))


def memberships(spark, teams):
    rows = [(team, member) for team, members in teams.items() for member in members]
    return frame(spark, rows, "team INT, member INT")


def test_connected_components_of_chain_star_and_pairs(spark):
    groups = [range(150), range(-60, 0), *([1000 + n, 2000 + n] for n in range(20))]
    edges = [
        *itertools.pairwise(groups[0]),
        *((-1, leaf) for leaf in groups[1]),
        *groups[2:] * 2,
    ]
    labelled = connected_components(frame(spark, edges, "a BIGINT, b BIGINT"))
    actual = labelled.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(row[1] for row in actual.collect()) == sorted(map(list, groups))
