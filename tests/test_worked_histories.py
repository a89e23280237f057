"""Tests for grouping, trends, retention and as-of queries on hand-checkable synthetic data."""

from datetime import datetime

from grantbook.analytics.queries import (
    inventor_retention,
    patent_novelty,
    technology_trends,
)
from grantbook.plans.clean import ensure_warehouse
from grantbook.quality.queries import company_groups
from grantbook.revisions.queries import patents_as_of
from tests.support import assert_same_rows, write_raw


def patents(**grant_years):
    return [(patent, None, f"{year}-01-06") for patent, year in grant_years.items()]


def test_retention_excludes_prior_inventors_and_zero_fills_empty_years(spark, tmp_path):
    inventors = {
        "a": ["veteran"],
        "b": ["veteran", "stays", "leaves"],
        "c": ["stays", "late", None],
    }
    data_dir = write_raw(
        tmp_path,
        raw_patents=patents(a=2012, b=2015, c=2017),
        raw_inventors=[
            (patent, "0", inventor)
            for patent in inventors
            for inventor in inventors[patent] * 2
        ],
    )
    expected = [
        (2015, 0, 2, 100.0),
        (2015, 1, 0, 0.0),
        (2015, 2, 1, 50.0),
        (2017, 0, 1, 100.0),
    ]
    assert_same_rows(
        inventor_retention(spark, data_dir), [(*row, False) for row in expected]
    )

    warehouse = ensure_warehouse(spark, data_dir, ["patents", "inventors"])
    assert_same_rows(
        inventor_retention(spark, warehouse.path, last_year=2016),
        [(2015, 0, 3, 100.0, True), (2015, 1, 0, 0.0, True)],
    )


def test_similar_company_names_are_grouped_transitively(spark, tmp_path):
    assignees = [
        ("a", "c1", "Acme, Inc."),
        ("a", "c2", "ACME GmbH"),
        ("b", "c2", "ACME GmbH"),
        ("c", "c3", "Acmes"),
        ("c", "c4", "Acmess Ltd"),
        ("a", "c5", "Zenith"),
        ("old", "c1", "Acme, Inc."),
    ]
    data_dir = write_raw(
        tmp_path,
        raw_patents=patents(a=2020, b=2020, c=2021, old=2010),
        raw_assignees=[
            (patent, "0", company, None, name) for patent, company, name in assignees
        ],
    )
    acme_group = [
        ("c1", 1, "c1", 3),
        ("c2", 2, "c1", 3),
        ("c3", 1, "c1", 3),
        ("c4", 1, "c1", 3),
    ]
    assert_same_rows(company_groups(spark, data_dir), [*acme_group, ("c5", 1, "c5", 1)])


def test_share_excludes_unclassified_patents_and_growth_requires_prior_year(
    spark, tmp_path
):
    classes = [
        ("a", "X"),
        ("a", "X"),
        ("a", "Y"),
        ("b", "X"),
        ("c", "X"),
        ("d", "Y"),
        ("e", None),
    ]
    data_dir = write_raw(
        tmp_path,
        raw_patents=patents(a=2020, b=2020, c=2021, d=2022, e=2022),
        raw_cpc=[(patent, "0", None, subclass) for patent, subclass in classes],
    )
    assert_same_rows(
        technology_trends(spark, data_dir),
        [
            ("X", 2020, 2, 100.0, None),
            ("Y", 2020, 1, 50.0, None),
            ("X", 2021, 1, 100.0, -50.0),
            ("Y", 2022, 1, 100.0, None),
        ],
    )


def test_cpc_pair_is_novel_only_in_first_year_across_full_history(spark, tmp_path):
    groups = {"old": "XY", "a": "XYZZ", "b": "YZ", "c": "XYZQ"}
    data_dir = write_raw(
        tmp_path,
        raw_patents=patents(old=2012, a=2016, b=2016, c=2018, bare=2019),
        raw_cpc=[
            (patent, "0", None, None, group)
            for patent in groups
            for group in groups[patent]
        ],
    )
    assert_same_rows(
        patent_novelty(spark, data_dir),
        [
            ("a", 2016, 3, 2, 2),
            ("b", 2016, 1, 1, 1),
            ("c", 2018, 6, 3, 0),
            ("bare", 2019, 0, 0, 0),
        ],
    )


def test_patents_as_of_ignores_revisions_after_cutoff(spark, tmp_path):
    early, cutoff, late = (datetime(2026, month, 1) for month in (1, 2, 3))
    data_dir = write_raw(
        tmp_path,
        raw_patents=patents(kept=2020, retitled=2020, withdrawn=2020, redated=2020),
        patent_revisions=[
            (1, late, "withdraw", "kept"),
            (2, cutoff, "upsert", "retitled", None, "2021", "Second"),
            (3, early, "upsert", "retitled", None, "2021", "First"),
            (4, late, "upsert", "retitled", None, "2021", "Third"),
            (5, early, "withdraw", "withdrawn"),
            (6, early, "upsert", "redated", None, "1999"),
            (7, early, "upsert", "added", "plant", "2022"),
        ],
    )
    assert_same_rows(
        patents_as_of(spark, data_dir, "2026-02-01"),
        [
            ("kept", None, "2020-01-06", None, 2020, None),
            ("retitled", None, "2021", "Second", 2021, 2),
            ("added", "plant", "2022", None, 2022, 7),
        ],
    )
