"""Tests for cleaning and the standard reports against hand-computed results."""

import pytest

from grantbook import CleaningOptions, open_tables
from grantbook.quality import losses
from grantbook.reporting import queries
from tests.example import CLEAN_EXAMPLE
from tests.support import assert_same_rows, collect_rows, write_raw

ORDERED_REPORTS = {
    queries.top_inventors: [
        (1, "i1", "Ana Ruiz", 3),
        (2, "i2", "Bo", 1),
        (3, "i3", "Ana Ruiz", 1),
        (4, "i4", None, 1),
    ],
    queries.top_companies: [(1, "c1", "Acme, Inc.", 2), (2, "c2", "Beta KK", 1)],
    queries.top_countries: [(1, "JP", 2), (2, "US", 2)],
    queries.yearly_grants: [(2015, 1), (2016, 3), (2026, 1)],
    queries.top_inventor_per_country: [
        (1, "US", "i1", "Ana Ruiz", 3),
        (2, "JP", "i2", "Bo", 1),
    ],
    queries.inventor_ranking: [
        (1, 1, 1, 1, "i1", "Ana Ruiz", 3),
        (2, 2, 2, 2, "i2", "Bo", 1),
        (3, 2, 2, 3, "i3", "Ana Ruiz", 1),
        (4, 2, 2, 4, "i4", None, 1),
    ],
    queries.summary_totals: [(5, 4, 2)],
    queries.country_share: [(1, "JP", 2, 50.0), (2, "US", 2, 50.0)],
}


@pytest.mark.parametrize("table", CLEAN_EXAMPLE)
def test_clean_tables(spark, example_dir, table):
    assert_same_rows(open_tables(spark, example_dir)[table], CLEAN_EXAMPLE[table])


@pytest.mark.parametrize("report", ORDERED_REPORTS)
def test_reports_return_expected_rows_in_order(spark, example_dir, report):
    assert collect_rows(report(spark, example_dir)) == ORDERED_REPORTS[report]


def test_cleaning_options(spark, example_dir):
    options = CleaningOptions(
        min_grant_year=2014, min_filing_year=2011, missing_spellings=("",)
    )
    tables = open_tables(spark, example_dir, options)
    assert ("L4", "NA") in collect_rows(tables["locations"])
    assert ("99",) in collect_rows(tables.cohort)
    assert_same_rows(
        tables["applications"], [("100", "2013-05-05"), ("300", "9999-01-01")]
    )


def test_dropped_rows_keep_their_raw_values(spark, example_dir):
    dropped = losses.dropped_rows(open_tables(spark, example_dir)).collect()

    def get_values_and_reasons(table, column):
        return {
            (row.raw_values[column], row.reason)
            for row in dropped
            if row.table_name == table
        }

    assert get_values_and_reasons("locations", "disambig_country") == {
        ("US", "repeat"),
        (None, "no_country"),
        ("NA", "no_country"),
    }
    assert get_values_and_reasons("applications", "line_no") == {
        ("1", "early_year"),
        ("3", "repeat"),
        ("5", "early_year"),
        ("7", "not_in_cohort"),
    }


def test_country_share_rounds_half_up(spark, tmp_path):
    data_dir = write_raw(
        tmp_path,
        raw_patents=[(str(n), None, "2020") for n in range(16)],
        raw_inventors=[
            (str(n), None, None, None, None, "L2" if n else "L1") for n in range(16)
        ],
        raw_locations=[("L1", None, "FR"), ("L2", None, "US")],
    )
    shares_df = queries.country_share(spark, data_dir)
    assert collect_rows(shares_df) == [(1, "US", 15, 93.8), (2, "FR", 1, 6.3)]
