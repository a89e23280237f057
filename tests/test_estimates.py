"""Test sketch-based estimates and the company similarity search against exact results."""

import bisect
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from grantbook.analytics import queries, sketches
from tests.support import expected_rows, collect_rows


@pytest.fixture(params=["corpus_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rollups_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT country, year, count(DISTINCT patent_id), count(DISTINCT inventor_id)
        FROM located_mentions GROUP BY CUBE (country, year)
    """
    exact_counts = {row[:2]: row[2:] for row in expected_rows(data_dir, "rollups", sql)}
    actual = collect_rows(queries.approx_country_year_counts(spark, data_dir))
    assert len(actual) == len(exact_counts)
    for row in actual:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT assignee_id, list(lag_days ORDER BY lag_days)
        FROM company_links JOIN patent_facts USING (patent_id)
        WHERE lag_days IS NOT NULL GROUP BY ALL
    """
    lags_by_company = dict(expected_rows(data_dir, "waits", sql))
    actual = collect_rows(queries.approx_grant_lag_quantiles(spark, data_dir))
    assert len(actual) == len(lags_by_company)
    for company, count, *estimates in actual:
        lags = lags_by_company[company]
        assert count == len(lags)
        for quantile, days in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert days in lags
            assert bisect.bisect_right(lags, days) >= (quantile - 0.01) * count
            assert bisect.bisect_left(lags, days) <= (quantile + 0.01) * count


def test_finds_all_heavy_hitter_companies(spark, data_dir):
    sql = """
        SELECT assignee_id, count(*) FROM nulled_assignees
        WHERE assignee_id IS NOT NULL AND disambig_assignee_organization IS NOT NULL GROUP BY ALL
    """
    exact_counts = dict(expected_rows(data_dir, "owners", sql))
    total = sum(exact_counts.values())
    actual = collect_rows(queries.approx_heavy_companies(spark, data_dir))
    heavy_hitters = {
        company for company, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for company, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[company] >= 0.004 * total
        assert abs(estimate - exact_counts[company]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    frequent_key = (
        when(bucket < 300, "hot").when(bucket < 305, "warm").when(bucket < 308, "cool")
    )
    df = spark.range(1_000_000).select(
        frequent_key.otherwise(col("id").cast("string")).alias("key")
    )
    assert collect_rows(sketches.frequent_values(df, "key", 0.0045).orderBy("key")) == [
        ("hot", pytest.approx(300_000, abs=500), 1_000_000),
        ("warm", pytest.approx(5_000, abs=500), 1_000_000),
    ]


def test_similarity_search_returns_top_five_per_company(spark, corpus_dir):
    exact_scores = defaultdict(dict)
    actual_scores = defaultdict(list)
    for company, other_company, similarity in expected_rows(
        corpus_dir, "company_similarities"
    ):
        exact_scores[company][other_company] = similarity
    for company, similar_company, similarity in collect_rows(
        queries.company_rivals(spark, corpus_dir)
    ):
        assert similarity == pytest.approx(exact_scores[company][similar_company])
        actual_scores[company].append(similarity)
    assert exact_scores
    for company, scores in exact_scores.items():
        assert sorted(actual_scores[company]) == pytest.approx(
            sorted(scores.values())[-5:]
        )
