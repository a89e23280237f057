"""Check the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from grantbook import open_tables
from grantbook.cleaning.relationships import build_relationships
from grantbook.cleaning.rules import get_cohort_ids, filter_to_cohort
from grantbook.reporting import queries
from grantbook.revisions.queries import patents_as_of
from tests.support import executed_plan, settings

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000", **LOW_SKEW_THRESHOLD_CONF}
    ):
        yield


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_mentions(spark):
    return spark.range(0, 120_000, numPartitions=12).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 1000)) AS patent_id",
        "md5(string(id)) AS inventor_id",
    )


def test_scans_prune_columns_and_push_down_filters(spark, example_dir):
    plan = executed_plan(queries.top_countries(spark, example_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "patent_id:string,patent_date:string",
        "patent_id:string,location_id:string",
        "location_id:string,disambig_country:string",
    }
    assert "GreaterThanOrEqual(patent_date,2015)" in plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    ["top_inventors", "top_companies", "top_inventor_per_country", "inventor_ranking"],
)
def test_name_lookup_sorts_only_top_ranked_mentions(spark, example_dir, name):
    plan = executed_plan(getattr(queries, name)(spark, example_dir))
    name_plan, join, count_plan = plan.partition("BroadcastHashJoin")
    assert join and "SortAggregate" in name_plan and "SortAggregate" not in count_plan


def test_patents_as_of_reads_source_files_directly(spark, example_dir):
    assert all(
        example_dir in path for path in patents_as_of(spark, example_dir).inputFiles()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mentions_are_shuffled_once_and_large_cohort_is_not_broadcast(
    spark, example_dir
):
    plan = executed_plan(open_tables(spark, example_dir)["inventors"])
    assert "Broadcast" not in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*inventor_id", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_relationships_scan_each_large_input_once(spark, example_dir):
    links = open_tables(spark, example_dir)["relationships"]
    links.collect()
    assert executed_plan(links).count("FileScan") == 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_filter_to_cohort_splits_skewed_join_key(spark):
    cohort = get_cohort_ids(spark.range(1000).selectExpr("string(id) AS patent_id"))
    assert (
        largest_task_share(
            filter_to_cohort(make_skewed_mentions(spark), cohort).distinct()
        )
        < 0.2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_build_relationships_splits_skewed_join_key(spark):
    companies = spark.range(1100).selectExpr(
        "string(id) AS patent_id", "'c' AS assignee_id"
    )
    links = build_relationships(make_skewed_mentions(spark), companies)
    assert largest_task_share(links.where(xxhash64(*links.columns) != 0)) < 0.2
