"""Tests that operators with shuffles return the same rows after shuffle output is lost."""

import pytest

from grantbook.llm.line_dedup import drop_common_lines
from grantbook.llm.simhash import near_duplicate_groups
from grantbook.llm.suffix_arrays import remove_repeated_bytes
from grantbook.llm.suffix_trees import remove_repeated_words
from tests.llm.corpus import collect_by_doc_id, documents, prose

ROWS = [(doc_id, prose(doc_id % 10, 60)) for doc_id in range(60)]


@pytest.mark.parametrize(
    ("operator", "is_untouched", "expected"),
    [
        (remove_repeated_words, "n_removed = 0", range(10)),
        (remove_repeated_bytes, "n_removed = 0", range(10)),
        (near_duplicate_groups, "component_id = doc_id", range(10)),
        (drop_common_lines, "n_dropped = 0", range(50, 60)),
    ],
)
@pytest.mark.usefixtures("as_on_a_cluster", "losing_shuffle_output")
def test_keeps_one_copy_of_each_text_after_shuffle_loss(
    spark, operator, is_untouched, expected
):
    result_df = operator(documents(spark, ROWS)).selectExpr(
        "doc_id", f"{is_untouched} AS untouched"
    )
    assert collect_by_doc_id(result_df, "untouched") == {
        doc_id: doc_id in expected for doc_id, _ in ROWS
    }
