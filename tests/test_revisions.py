"""Test revision merges: incremental batches, idempotency and failure recovery."""

from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from grantbook import open_tables
from grantbook.revisions import queries
from grantbook.revisions.company_counts import CompanyYearCounts, build_ownership_links
from grantbook.revisions.store import RevisedPatents
from grantbook.sources.raw import RawFolder
from tests.example import CLEAN_EXAMPLE
from tests.support import assert_same_rows, expected_rows, build_raw_table

UNREVISED = [(*row, None) for row in CLEAN_EXAMPLE["patents"]]


def load_patent_store(spark, data_dir, store_dir):
    patents = RevisedPatents(spark, str(store_dir))
    patents.load(open_tables(spark, data_dir)["patents"])
    return patents


def feed(spark, *rows):
    return spark.createDataFrame(build_raw_table("patent_revisions", rows))


def test_overlapping_incremental_merges_match_full_recompute(
    spark, awkward_dir, tmp_path
):
    raw = RawFolder(spark, awkward_dir)
    patents = load_patent_store(spark, awkward_dir, tmp_path)
    counts = CompanyYearCounts(
        spark, str(tmp_path / "counts"), patents, build_ownership_links(raw)
    )
    counts.update()
    for batch_filter in ("revision_id >= 40", "revision_id < 60"):
        patents.merge(raw.read("patent_revisions").where(batch_filter))
        counts.update()
        counts.update()

    assert_same_rows(
        patents.read(), expected_rows(awkward_dir, "merge_patent_revisions")
    )
    expected_counts = expected_rows(awkward_dir, "refresh_company_counts")
    assert_same_rows(
        counts.read(), [(*key, after) for *key, _, after in expected_counts if after]
    )


def test_revision_queries_are_idempotent(spark, awkward_dir, tmp_path):
    for query in (queries.revision_diff, queries.refresh_company_counts) * 2:
        result = query(spark, awkward_dir, str(tmp_path))
        assert_same_rows(result, expected_rows(awkward_dir, query.__name__))
    assert queries.revision_diff(spark, awkward_dir, str(tmp_path), since=2).isEmpty()


def test_late_arriving_revision_does_not_restore_deleted_patent(
    spark, example_dir, tmp_path
):
    patents = load_patent_store(spark, example_dir, tmp_path)
    older_ts = datetime(2026, 1, 1)
    newer_ts = datetime(2026, 2, 1)
    deletes = (1, newer_ts, "withdraw", "100"), (
        2,
        newer_ts,
        "upsert",
        "0101",
        None,
        "1999",
    )
    patents.merge(feed(spark, *deletes))
    patents.merge(
        feed(
            spark,
            (3, older_ts, "upsert", "100", None, "2020"),
            (4, older_ts, "upsert", "0101", None, "2020"),
            (5, older_ts, "upsert", "N/A", None, "2020"),
            (6, None, "withdraw", "300"),
            (7, older_ts, "amend", "300"),
            (7, older_ts, "amend", "300"),
        )
    )
    assert_same_rows(patents.read(), UNREVISED[2:])
    assert_same_rows(
        patents.unusable().select("revision_id", "reason"),
        [(5, "no_patent_id"), (6, "no_revision_time"), (7, "unknown_kind")],
    )


def test_failed_merge_leaves_table_unchanged(spark, example_dir, tmp_path):
    patents = load_patent_store(spark, example_dir, tmp_path)
    valid_df = feed(
        spark, (1, datetime(2026, 1, 1), "upsert", "100", None, "2020")
    ).repartition(1)
    with pytest.raises(Exception, match="stopped"):
        patents.merge(
            valid_df.withColumn("patent_title", raise_error("stopped").cast("string"))
        )
    assert_same_rows(patents.read(), UNREVISED)
    patents.merge(valid_df)
    assert_same_rows(
        patents.read(), [("100", None, "2020", None, 2020, 1), *UNREVISED[1:]]
    )
