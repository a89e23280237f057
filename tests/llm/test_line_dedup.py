"""Tests for line deduplication, checked against reference SQL, and its sorted-run index."""

import pytest

from grantbook.llm import queries
from grantbook.llm.line_dedup import (
    SORTED_BUCKET_SCAN_CONF,
    LineIndex,
    drop_common_lines,
    hashed_lines,
    with_deduplicated_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, run_reference_sql
from tests.support import assert_same_rows, executed_plan, settings

BOILERPLATE_LINE = "This line is long enough to count as boilerplate."


def test_report_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(
        "common_line_removal", queries.read_table(spark, corpus_dir, "documents")
    )
    assert_same_rows(queries.common_line_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_handles_thresholds_case_and_whitespace(spark, as_on_a_cluster, batches):
    equivalent_texts = [
        BOILERPLATE_LINE,
        BOILERPLATE_LINE.upper(),
        f"\t{BOILERPLATE_LINE} \r",
        f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n",
        BOILERPLATE_LINE,
    ]
    distinct_texts = [
        f"{BOILERPLATE_LINE} ",
        f"{BOILERPLATE_LINE} ",
        BOILERPLATE_LINE.replace(" ", "  "),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *equivalent_texts,
        *distinct_texts,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    texts += (
        ["é" * 39] * 6
        + ["é" * 40] * 5
        + ["É" * 40] * 4
        + ["\n".join([prose(1, 20)] * 9)] * 4
    )
    texts += [
        "\n".join(prose(line, 12) for line in range(n, 3000, 1 + n % 2))
        for n in range(7)
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = drop_common_lines(docs_df, batches=batches)
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256)"),
        run_reference_sql("common_line_removal", docs_df),
    )


def test_duplicate_rows_count_once_and_null_ids_never_retain_common_lines(spark):
    rare_line = prose(1, 20)
    rows = [
        (1, rare_line),
        (1, rare_line),
        (2, rare_line),
        (None, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
        (4, BOILERPLATE_LINE),
        (4, BOILERPLATE_LINE),
    ]
    result_df = with_deduplicated_text(
        documents(spark, [*rows, (5, None)]), min_documents=3, batches=2
    )
    assert_same_rows(result_df, [*rows[:3], (None, ""), (3, ""), *rows[5:], (5, None)])


def test_index_grows_and_compacts_across_jobs(spark, tmp_path):
    def make_batch(batch_id):
        rows = [
            (10 * batch_id + n, f"{BOILERPLATE_LINE}\n{prose(batch_id, 20)}")
            for n in range(2)
        ]
        return hashed_lines(documents(spark, rows))

    run_layouts = []
    for batch_id in [0, 1, 1, 2, 3, 4]:
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        index.add(make_batch(batch_id), f"delivery {batch_id}")
        run_layouts.append(sorted((run.level, run.batches) for run in index.runs))
    assert run_layouts == [
        [(0, 1)],
        [(1, 2)],
        [(1, 2)],
        [(0, 1), (1, 2)],
        [(2, 4)],
        [(0, 1), (2, 4)],
    ]

    duplicates_df = index.surplus(make_batch(0).union(make_batch(4)), min_documents=10)
    assert_same_rows(duplicates_df.select("id", "number"), [(0, 0), (40, 0), (41, 0)])
    assert index.surplus(make_batch(4), min_documents=11).isEmpty()
    assert not [
        table for table in spark.catalog.listTables() if "line_index" in table.name
    ]

    make_batch(5).write.parquet(str(tmp_path / "next"))
    with settings(
        spark, {**SORTED_BUCKET_SCAN_CONF, "spark.sql.shuffle.partitions": "2"}
    ):
        unseen_df = index.unseen(spark.read.parquet(str(tmp_path / "next"))).select(
            "id", "number"
        )
        assert_same_rows(unseen_df, [(50, 1), (51, 1)])
    plan = executed_plan(unseen_df)
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange") == plan.count("Sort [") == 1
