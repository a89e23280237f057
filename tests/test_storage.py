"""Tests for the versioned table, warehouse, link store and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from grantbook.plans.clean import ensure_warehouse
from grantbook.plans.queries import location_lookup
from grantbook.schemas import CLEAN_SCHEMAS
from grantbook.sources import commit_log
from grantbook.sources.files import InputError, Location
from grantbook.sources.link_store import LinkStore
from grantbook.sources.scratch import (
    IterationCheckpoint,
    materialize_counted,
    get_shared_folder,
    temporary_copy,
)
from grantbook.sources.versioned import Commit, VersionedTable
from tests.example import CLEAN_EXAMPLE
from tests.support import assert_same_rows, frame

KEY_VALUE_SCHEMA = "key STRING, value INT"


def count_files_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_change_sets=2
    )
    assert table.read().count() == 0
    states = [[(str(i), i) for i in range(600)] + [("1", -1), (None, 0)]]
    table.replace(frame(spark, states[0], KEY_VALUE_SCHEMA).coalesce(1))
    large_batch = [(f"new {i}", i) for i in range(2000)]
    for batch in (
        [("1", 7)],
        [("1", 8), ("1", 9), ("x", 1)],
        [("2", 0)],
        large_batch,
        [("x", 2)],
    ):
        table.upsert(frame(spark, batch, KEY_VALUE_SCHEMA).coalesce(1))
        states.append([row for row in states[-1] if row[0] not in dict(batch)] + batch)

    commit_kinds = [commit.kind for commit in table.history()]
    assert commit_kinds == [
        "snapshot",
        "changes",
        "changes",
        "merged",
        "changes",
        "snapshot",
    ]
    assert len(table.superseded()) == 5
    for version, state in enumerate(states, 1):
        assert_same_rows(table.read(version), state)
        expected = [row for row in state if row[0] in ("1", "3", "x")]
        assert_same_rows(
            table.lookup(frame(spark, zip("13xx"), "key STRING"), version), expected
        )


def test_incomplete_commit_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.upsert(frame(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    # Truncate the second commit log entry to simulate a partial write, then reopen the table.
    Location(spark, f"{tmp_path}/_log/00000002.json").write_text('[{"vers')
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(frame(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_latest_commit_lookup_avoids_full_log_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "_log").mkdir()
    for version in range(1, 1001):
        entry = [Commit(version, "snapshot", 0, "rows", None)._asdict()]
        (tmp_path / "_log" / f"{version:08d}.json").write_text(json.dumps(entry))
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    monkeypatch.setattr(commit_log, "Location", location_spy := Mock(wraps=Location))
    assert table.latest().version == 1000
    assert location_spy.call_count < 25


def test_iteration_checkpoint_replaces_previous_state(spark):
    with IterationCheckpoint() as checkpoint:
        first_df = checkpoint.write(spark.range(3))
        second_df = checkpoint.write(first_df.selectExpr("id + 1 AS id"))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        assert [file.exists() for file in files] == [False, True]
        assert_same_rows(second_df, [(1,), (2,), (3,)])
    assert not files[1].exists()


def test_read_by_year_prunes_partitions(spark, example_dir, tmp_path):
    warehouse = ensure_warehouse(spark, example_dir, ["patents"], str(tmp_path))
    assert count_files_scanned(warehouse.read("patents")) == 3
    assert count_files_scanned(warehouse.patents_of_year(2016)) == 1
    assert warehouse.patents_of_year(2016).count() == 3
    assert warehouse.patents_of_year(1999).count() == 0
    with pytest.raises(InputError, match="inventors is not stored"):
        warehouse.read("inventors")


def test_catalog_tables_reflect_reloaded_data(spark, example_dir, tmp_path):
    warehouse = ensure_warehouse(
        spark, example_dir, ["patents", "locations"], str(tmp_path)
    )
    warehouse.register_in_catalog("example")
    assert_same_rows(spark.table("example.patents"), CLEAN_EXAMPLE["patents"])
    new_rows = [("1", None, "2030", None, 2030)]
    warehouse.write("patents", frame(spark, new_rows, CLEAN_SCHEMAS["patents"].toDDL()))
    warehouse.register_in_catalog("example")
    assert_same_rows(spark.table("example.patents"), new_rows)
    assert_same_rows(spark.table("example.locations"), CLEAN_EXAMPLE["locations"])
    with pytest.raises(ValueError, match="already has example.patents"):
        ensure_warehouse(spark, example_dir, ["patents"]).register_in_catalog("example")


def test_link_lookups_scan_one_file(spark, tmp_path):
    links = CLEAN_EXAMPLE["relationships"]
    schema = CLEAN_SCHEMAS["relationships"].toDDL()
    LinkStore(spark, str(tmp_path)).store(frame(spark, links, schema), buckets=5)
    store = LinkStore(spark, str(tmp_path))
    lookups = {"patent": "300", "inventor": "i1", "company": "c1"}
    for column_index, (key, value) in enumerate(lookups.items()):
        result_df = store.lookup(key, value)
        assert count_files_scanned(result_df) == 1
        assert_same_rows(
            result_df, [link for link in links if link[column_index] == value]
        )
    assert store.lookup("company", "unknown").count() == 0


def test_location_lookup_prunes_buckets(spark, example_dir, tmp_path):
    location_lookup(spark, example_dir, "L3", str(tmp_path))
    files = (tmp_path / "inventors").glob("part-*")
    other_files = [
        file
        for file in files
        if "L3" not in pq.read_table(file)["location_id"].to_pylist()
    ]
    # Corrupt the other buckets so that the lookup fails if it reads any of them.
    for file in other_files:
        file.write_bytes(b"spoiled")
    assert other_files
    result_df = location_lookup(spark, str(tmp_path), "L3")
    assert_same_rows(result_df, [("L3", "D200", "i3", "Ana Ruiz", None)])


def test_materialized_copies_are_written_to_shared_folder(spark):
    materialized_df, count = materialize_counted(spark.range(10).where(col("id") > 2))
    assert count == materialized_df.count() == 7
    assert all(
        urlparse(get_shared_folder(spark)).path in path
        for path in materialized_df.inputFiles()
    )
    with temporary_copy(materialized_df) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert materialized_df.count() == 7


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///x"
