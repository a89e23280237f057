"""Holdout accuracy of the models, and their behaviour on synthetic and degenerate data."""

import random
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from grantbook import open_tables
from grantbook.models import queries, topics
from tests.support import assert_same_rows, expected_rows, collect_rows, write_raw

SECTIONS_SQL = """
    SELECT patent_id, year, min(cpc_section) FILTER (WHERE cpc_sequence = '0')
    FROM patent_years LEFT JOIN nulled_cpc USING (patent_id) GROUP BY ALL
"""


def test_section_classifier_beats_majority_class_baseline(spark, corpus_dir):
    patents = expected_rows(corpus_dir, "sections", SECTIONS_SQL)
    train_counts = Counter(
        section for _, year, section in patents if section and year <= 2022
    )
    predictions = collect_rows(queries.predict_technology_section(spark, corpus_dir))
    holdout = [
        (patent, section)
        for patent, year, section in patents
        if not section or year > 2022
    ]
    assert_same_rows([row[:2] for row in predictions], holdout)
    assert {predicted for _, _, predicted in predictions} <= train_counts.keys()

    labelled = [(actual, predicted) for _, actual, predicted in predictions if actual]
    baseline_accuracy = mean(
        actual == train_counts.most_common(1)[0][0] for actual, _ in labelled
    )
    assert (
        mean(actual == predicted for actual, predicted in labelled)
        > baseline_accuracy + 0.5
    )


def test_grant_lag_model_beats_median_baseline(spark, corpus_dir):
    sql = (
        "SELECT patent_id, year, lag_days FROM patent_facts WHERE lag_days IS NOT NULL"
    )
    lags = expected_rows(corpus_dir, "lags", sql)
    median_lag = median(days for _, year, days in lags if year <= 2022)
    predictions = collect_rows(queries.predict_grant_lag(spark, corpus_dir))
    holdout = [(patent, days) for patent, year, days in lags if year > 2022]
    assert_same_rows([row[:2] for row in predictions], holdout)
    mae = mean(abs(actual - predicted) for _, actual, predicted in predictions)
    assert mae < 0.8 * mean(abs(actual - median_lag) for _, actual, _ in predictions)


def test_models_fit_single_training_patent_without_holdout_leakage(spark, tmp_path):
    data_dir = write_raw(
        tmp_path,
        raw_patents=[
            ("old", None, "2020-01-11", None, "NaN"),
            ("new", "plant", "2024-01-01", "Rose", "inf"),
        ],
        raw_applications=[
            (1, None, "old", "2020-01-01"),
            (2, None, "new", "2023-01-01"),
        ],
        raw_cpc=[("old", "0", "A"), ("new", "0", "B")],
        raw_assignees=[("old", "0", "c1", None, "Acme")],
    )
    assert collect_rows(queries.predict_technology_section(spark, data_dir)) == [
        ("new", "B", "A")
    ]
    assert_same_rows(queries.predict_grant_lag(spark, data_dir), [("new", 365, 10.0)])
    assert collect_rows(queries.company_segments(spark, data_dir)) == [("c1", 1, 0)]


def test_segments_explain_most_profile_variance(spark, corpus_dir, tmp_path):
    sql = """
        SELECT DISTINCT assignee_id, patent_id, cpc_section
        FROM company_links JOIN nulled_cpc USING (patent_id) WHERE cpc_section IS NOT NULL
    """
    counts = defaultdict(Counter)
    patents = defaultdict(set)
    for company, patent, section in expected_rows(corpus_dir, "holdings", sql):
        counts[company][section] += 1
        patents[company].add(patent)
    codes = sorted(set().union(*counts.values()))

    actual = collect_rows(
        queries.company_segments(spark, corpus_dir, out_dir=str(tmp_path))
    )
    assert_same_rows(
        [row[:2] for row in actual], [(key, len(ids)) for key, ids in patents.items()]
    )
    members = defaultdict(list)
    for company, _, segment in actual:
        members[segment].append(
            [counts[company][code] / counts[company].total() for code in codes]
        )

    def inertia(profiles):
        return np.var(profiles, axis=0).sum() * len(profiles)

    assert members.keys() <= set(range(8))
    assert sum(map(inertia, members.values())) < 0.5 * inertia(
        np.concatenate([*members.values()])
    )
    for segment, size, profile in spark.read.parquet(
        f"{tmp_path}/segment_profiles"
    ).collect():
        assert size == len(members[segment])
        shares = [profile.get(code, 0) for code in codes]
        assert shares == pytest.approx(np.mean(members[segment], axis=0))


def test_segments_handle_high_cardinality_sections(spark, tmp_path):
    ids = list(map(str, range(12_000)))
    data_dir = write_raw(
        tmp_path,
        raw_patents=[(id, None, "2020") for id in ids],
        raw_cpc=[(id, "0", f"section {id}") for id in ids],
        raw_assignees=[
            (id, "0", prefix + id[-1], None, "Acme") for id in ids for prefix in "ab"
        ],
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.company_segments(spark, data_dir))
    }
    assert {count for count, _ in actual.values()} == {1200}
    assert all(actual[f"a{digit}"] == actual[f"b{digit}"] for digit in range(10))


def test_topic_vocabulary_covers_informative_terms_of_all_abstracts(spark, tmp_path):
    # Each group of five patents shares 200 synthetic terms (60,000 total) in its second abstracts.
    texts = [" ".join(f"w{n // 5}x{word}" for word in range(200)) for n in range(1500)]
    data_dir = write_raw(
        tmp_path,
        raw_patents=[(str(n), None, "2020") for n in range(1500)],
        raw_abstracts=[
            (str(n), doc) for n, text in enumerate(texts) for doc in ("a", text)
        ],
    )
    result = topics.find_topics(open_tables(spark, data_dir), topics=2, described_by=3)
    assert result.assignments.where("topic IS NOT NULL").count() == 1500


def test_topics_recover_synthetic_themes_and_ignore_stop_words(spark, tmp_path):
    # Synthetic abstracts: stop words plus terms from one of three themes.
    rng = random.Random(21)
    themes = [
        ("rotor", "blade", "hub"),
        ("gene", "cell", "enzyme"),
        ("pixel", "lens", "frame"),
    ]
    stop_words = ("the", "a", "of", "device", "method")

    def make_abstract(index):
        return " ".join(
            rng.choices(themes[index % 3], k=10) + rng.choices(stop_words, k=15)
        )

    data_dir = write_raw(
        tmp_path,
        raw_patents=[(str(n), None, "2020" if n < 60 else "2021") for n in range(121)],
        raw_abstracts=[
            *((str(n), make_abstract(n)) for n in range(120)),
            ("120", "the"),
        ],
    )
    shares = queries.abstract_topics(spark, data_dir, n=3).collect()
    top_words = {
        frozenset(row.top_words.split(", ")) for row in shares if row.topic is not None
    }
    assert top_words == set(map(frozenset, themes))
    assert sorted(row.patent_count for row in shares) == [1, *[20] * 6]
    assert sum(row.share_pct for row in shares) == pytest.approx(200)


def test_corpus_topics_align_with_technology_sections(spark, corpus_dir):
    sections = {
        row[0]: row[2] for row in expected_rows(corpus_dir, "sections", SECTIONS_SQL)
    }
    result = topics.find_topics(
        open_tables(spark, corpus_dir), topics=12, described_by=8
    )
    counts_by_topic = defaultdict(Counter)
    for patent, _, topic in collect_rows(result.assignments):
        counts_by_topic[topic][sections[patent]] += 1
    majority_count = sum(max(counts.values()) for counts in counts_by_topic.values())
    assert majority_count > 0.5 * sum(
        counts.total() for counts in counts_by_topic.values()
    )
