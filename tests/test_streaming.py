"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from grantbook import CleaningOptions, open_tables
from grantbook.cli import main
from grantbook.sources.bucketed import BucketSpec
from grantbook.streaming.counts import CompanyLeaderboard, CountryCounts, WeeklyGrants
from grantbook.streaming.job import read_feed
from grantbook.streaming.tables import (
    PatentFileIngest,
    RelationshipLinker,
    RevisionApplier,
)
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE
from tests.support import (
    assert_same_rows,
    executed_plan,
    expected_rows,
    frame,
    build_raw_table,
    collect_rows,
    settings,
    write_raw,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamHarness:
    """Writes files to a job's feed directories and processes them with a new job instance."""

    def __init__(self, spark, kind, root, data_dir):
        self.spark = spark
        self.kind = kind
        self.root = root
        self.tables = open_tables(spark, data_dir)

    def run(self, **rows_by_table):
        feeds = []
        for table in self.kind.feeds:
            feed_dir = self.root / table
            feed_dir.mkdir(exist_ok=True)
            if table in rows_by_table:
                filename = f"{len(list(feed_dir.iterdir()))}.parquet"
                pq.write_table(
                    build_raw_table(table, rows_by_table[table]), feed_dir / filename
                )
            feeds.append(read_feed(self.spark, str(feed_dir), table))
        job = self.kind(self.spark, str(self.root / "job"), self.tables)
        job.catch_up(*feeds)
        self.tables = None
        return job

    def forget_batch(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash between write and commit."""
        for commit_file in (self.root / "job" / "checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


def run_with_a_crash(spark, kind, root, data_dir):
    rows_by_table = generate_edge_case_tables()
    harness = StreamHarness(spark, kind, root, data_dir)
    for batch_id in range(3):
        job = harness.run(
            **{table: rows_by_table[table][batch_id::3] for table in kind.feeds}
        )
        if batch_id == 1:
            harness.forget_batch(1)
    return job


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (WeeklyGrants, "weekly_grants"),
        (CountryCounts, "country_patent_counts"),
        (RelationshipLinker, "build_relationships"),
        (RevisionApplier, "merge_patent_revisions"),
    ],
)
def test_stream_equals_batch(spark, awkward_dir, tmp_path, kind, statement):
    job = run_with_a_crash(spark, kind, tmp_path, awkward_dir)
    assert_same_rows(job.read(), expected_rows(awkward_dir, statement))


def test_ingest_appends_and_quarantines_each_file_once(spark, awkward_dir, tmp_path):
    job = run_with_a_crash(spark, PatentFileIngest, tmp_path, awkward_dir)
    assert_same_rows(job.read(), expected_rows(awkward_dir, "clean_delivered_patents"))
    statuses = [row[:2] for row in expected_rows(awkward_dir, "validate_tsv_files")]
    quarantined = [(file, status) for file, status in statuses if status != "ok"]
    assert_same_rows(job.refused().select("file_id", "status"), quarantined)


def test_leaderboard_equals_top_companies(spark, awkward_dir, tmp_path):
    class TopFive(CompanyLeaderboard):
        length = 5

    leaderboard_df = run_with_a_crash(spark, TopFive, tmp_path, awkward_dir).read()
    statement = "SELECT * EXCLUDE (name) FROM top_companies WHERE position <= 5"
    assert_same_rows(
        leaderboard_df.drop("name"), expected_rows(awkward_dir, "top_five", statement)
    )
    name_variants = {row[1:3] for row in expected_rows(awkward_dir, "clean_companies")}
    assert (
        set(collect_rows(leaderboard_df.select("assignee_id", "name"))) <= name_variants
    )


def test_late_assignee_replaces_placeholder_null_but_keeps_source_null(
    spark, example_dir, tmp_path
):
    harness = StreamHarness(spark, RelationshipLinker, tmp_path, example_dir)
    job = harness.run(
        raw_inventors=[("100", "0", "i1"), ("300", "0", "i2")],
        raw_assignees=[("300", "0", None, None, "Nameless Ltd")],
    )
    assert_same_rows(job.read(), [("100", "i1", None), ("300", "i2", None)])
    job = harness.run(
        raw_assignees=[(id, "0", "c1", None, "Acme") for id in ("100", "300")]
    )
    assert_same_rows(
        job.read(), [("100", "i1", "c1"), ("300", "i2", "c1"), ("300", "i2", None)]
    )


def test_batch_lookup_prunes_buckets_without_shuffling_stored_rows(
    spark, as_on_a_cluster, tmp_path
):
    patent_ids = list(map(str, range(200)))
    data_dir = write_raw(
        tmp_path / "raw", raw_patents=[(id, None, "2020") for id in patent_ids]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        harness = StreamHarness(spark, RelationshipLinker, tmp_path, data_dir)
        job = harness.run(raw_inventors=[(id, "0", "i1") for id in patent_ids])
    batch_df = frame(spark, [("7",)], "patent_id STRING")
    (bucket_id,) = BucketSpec(["patent_id"], 8).touched_by(batch_df)
    # Corrupt the other buckets so that the lookup fails if it reads any of them.
    files = tmp_path.glob("job/*/v*/part-*")
    other_files = [file for file in files if f"_{bucket_id:05d}." not in file.name]
    for file in other_files:
        file.write_bytes(b"spoiled")
    assert len(other_files) == 2 * 7

    for table in (job.cohort, job.links):
        result_df = table.lookup(batch_df)
        assert [row.patent_id for row in result_df.collect()] == ["7"]
        plan_parts = executed_plan(result_df).partition("Bucketed: true")
        assert plan_parts[1] and "Exchange" not in plan_parts[0]


def test_job_persists_options_from_first_run(spark, example_dir, tmp_path):
    harness = StreamHarness(spark, WeeklyGrants, tmp_path, example_dir)
    harness.tables = open_tables(
        spark, example_dir, CleaningOptions(min_grant_year=2020)
    )
    for _ in range(2):
        job = harness.run(raw_patents=[("1", None, "2019"), ("2", None, "2020")])
    assert collect_rows(job.read()) == [(2020, None, 2)]
    with pytest.raises(ValueError, match="was started with"):
        WeeklyGrants(spark, job.path, options=CleaningOptions())


def test_running_job_publishes_after_each_batch(spark, tmp_path):
    feed_dir = tmp_path / "inbox"
    job = WeeklyGrants(spark, str(tmp_path / "job"))
    feed_dir.mkdir()
    query = job.start(
        read_feed(spark, str(feed_dir), "raw_patents"), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            pq.write_table(
                build_raw_table("raw_patents", [("1", None, "2021-01-01")]),
                tmp_path / "new",
            )
            (tmp_path / "new").rename(feed_dir / f"{count}.parquet")
            query.processAllAvailable()
            # The first call can miss the file if a directory listing began just before it arrived.
            query.processAllAvailable()
            assert collect_rows(job.read()) == [(2021, date(2020, 12, 28), count)]
    finally:
        query.stop()


def test_command_line(spark, example_dir, tmp_path):
    feed_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")
    feed_dir.mkdir()
    pq.write_table(
        build_raw_table("raw_inventors", EXAMPLE["raw_inventors"]),
        feed_dir / "1.parquet",
    )
    arguments = [
        "stream",
        "country-counts",
        "--feed",
        str(feed_dir),
        "--out",
        output_dir,
    ]
    with pytest.raises(ValueError, match="needs the patent tables"):
        main(arguments)
    main([*arguments, "--data", example_dir])
    assert_same_rows(CountryCounts(spark, output_dir).read(), [("JP", 2), ("US", 2)])
