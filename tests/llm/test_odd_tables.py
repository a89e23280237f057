"""Tests for each operator on empty input and on collisions with its own column names."""

import pytest
from pyspark.sql.functions import lit

from grantbook.llm import bpe
from grantbook.llm.decontamination import flag_contamination
from grantbook.llm.line_dedup import drop_common_lines
from grantbook.llm.quality_classifier import fit_line_quality_model
from grantbook.llm.quality_rules import apply_quality_rules
from grantbook.llm.queries import standard_vocabulary
from grantbook.llm.simhash import near_duplicate_groups
from grantbook.llm.suffix_arrays import remove_repeated_bytes
from grantbook.llm.suffix_trees import remove_repeated_words
from grantbook.session import run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, frame

PASSAGE = prose(0, 40)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *[PASSAGE] * 6]),
    (9, PASSAGE),
    (None, PASSAGE),
    (None, None),
]
INTERNAL_COLUMN_NAMES = (
    "id variant row record line number count language spans item quality _other_id a.b"
)


def contamination(table):
    benchmark_df = frame(
        table.sparkSession, [(1, PASSAGE)], "item_id long, text string"
    )
    return flag_contamination(table, benchmark_df)


def quality_scores(table):
    labels_df = frame(
        table.sparkSession, [(n, n // 8) for n in range(12)], "doc_id long, quality int"
    )
    return fit_line_quality_model(table, labels_df).score(table)


def token_round_trip(table):
    return bpe.decode(bpe.encode(table, standard_vocabulary()), standard_vocabulary())


@pytest.mark.parametrize(
    "operator",
    [
        contamination,
        near_duplicate_groups,
        quality_scores,
        token_round_trip,
        apply_quality_rules,
        remove_repeated_words,
        remove_repeated_bytes,
        drop_common_lines,
    ],
)
def test_handles_empty_input_and_column_name_collisions(spark, operator):
    baseline_df = operator(documents(spark, ROWS))
    output_columns = [
        name for name in baseline_df.columns if name not in ("doc_id", "text")
    ]
    extra_columns = [*INTERNAL_COLUMN_NAMES.split(), *map(str.upper, output_columns)]
    inputs = {
        "empty": documents(spark, []),
        "clashing": documents(spark, ROWS).withColumns(
            dict.fromkeys(extra_columns, lit("extra"))
        ),
    }
    outputs = run_concurrently(spark, lambda name: operator(inputs[name]), inputs)

    assert outputs["empty"].dtypes == baseline_df.dtypes
    assert outputs["empty"].collect() == []
    rows = outputs["clashing"].collect()
    assert len(rows) == len(ROWS)
    assert_same_rows(
        [[row[name] for name in baseline_df.columns] for row in rows], baseline_df
    )
    if "text" in baseline_df.columns:
        assert {
            row[name] for row in rows for name in INTERNAL_COLUMN_NAMES.split()
        } == {"extra"}
