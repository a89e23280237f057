"""Test that results stay correct when completed shuffle output is lost and recomputed."""

import pytest

from grantbook.catalogue import batch_queries
from tests.support import assert_same_rows, expected_rows

# These queries number or tag rows by partition; recomputation must not change their results.
SENSITIVE_QUERIES = [
    "inventor_ranking",
    "inventor_ranking_full",
    "patent_revision_history",
    "quarantine_dropped_rows",
    "company_groups",
]


@pytest.mark.parametrize("name", SENSITIVE_QUERIES)
@pytest.mark.usefixtures("as_on_a_cluster", "losing_shuffle_output")
def test_results_are_correct_after_shuffle_output_loss(spark, awkward_dir, name):
    assert_same_rows(
        batch_queries()[name](spark, awkward_dir), expected_rows(awkward_dir, name)
    )
