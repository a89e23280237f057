"""Tests for applying synthetic revisions to the worked example's warehouse tables."""

from datetime import datetime

import pyarrow.parquet as pq

from grantbook.cli import main
from grantbook.plans.clean import ensure_warehouse
from grantbook.plans.update import update_from_revisions
from grantbook.schemas import CORE_TABLES
from grantbook.sources.warehouse import LINK_LOOKUP
from tests.example import CLEAN_EXAMPLE
from tests.support import assert_same_rows, build_raw_table

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)
FIRST_REVISIONS = [
    (1, LATE, "withdraw", "100"),
    (2, LATE, "upsert", "99", None, "2020"),
    (3, LATE, "amend", "400"),
]
SECOND_REVISIONS = [
    *FIRST_REVISIONS,
    (4, EARLY, "upsert", "100", None, "2020"),
    (5, LATE, "upsert", "300", None, "1999"),
]


def test_revisions_propagate_to_all_tables_until_reload(spark, example_dir, tmp_path):
    tables_dir, reports_dir, feed_path = (
        str(tmp_path / name) for name in ("tables", "reports", "feed")
    )
    warehouse = ensure_warehouse(
        spark, example_dir, [*CORE_TABLES, "abstracts", LINK_LOOKUP], tables_dir
    )
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("tables/**/part-*")
    }

    pq.write_table(build_raw_table("patent_revisions", FIRST_REVISIONS), feed_path)
    dir_args = ["--raw", example_dir, "--tables", tables_dir, "--reports", reports_dir]
    main(["update", "--revisions", feed_path, *dir_args])
    second_batch_df = spark.createDataFrame(
        build_raw_table("patent_revisions", SECOND_REVISIONS)
    )
    rejected_df = update_from_revisions(
        spark, second_batch_df, example_dir, tables_dir, reports_dir
    )
    assert_same_rows(rejected_df.select("revision_id", "reason"), [(3, "unknown_kind")])
    assert initial_mtimes == {file: file.stat().st_mtime_ns for file in initial_mtimes}

    inserted_rows = {
        "patents": [("99", None, "2020", None, 2020)],
        "applications": [("99", "2010-01-01")],
        "inventors": [("99", "i5", "Cy Lund", "L1")],
        "companies": [("99", "c2", "Beta KK", "3")],
        "relationships": [("99", "i5", "c2")],
        "abstracts": [("99", "C")],
        "locations": [],
    }
    for name, rows in inserted_rows.items():
        unchanged_rows = [
            row for row in CLEAN_EXAMPLE[name] if row[0] not in ("100", "300")
        ]
        assert_same_rows(warehouse.read(name), unchanged_rows + rows)
    assert (
        tmp_path / "reports" / "top_companies.csv"
    ).read_text() == "name,patents\nBeta KK,1\n"
    assert_same_rows(
        warehouse.links_of("company", "c2"), inserted_rows["relationships"]
    )
    expected_inventors = [
        ("L1", "99", "i5", "Cy Lund", "c2"),
        ("L1", "0101", "i1", "Ana Ruiz", None),
    ]
    assert_same_rows(warehouse.inventors_at("L1"), expected_inventors)

    ensure_warehouse(spark, example_dir, ["patents"], tables_dir)
    assert_same_rows(warehouse.read("patents"), CLEAN_EXAMPLE["patents"])
