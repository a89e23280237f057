"""Test the CRF against brute-force enumeration and the classifier on held-out documents."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantbook.llm import crf, queries
from grantbook.llm.quality_classifier import fit_line_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate synthetic low-quality text."""
    return "$$$ ".join(prose(seed, n_words).upper().split())


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 2])
    emissions = 2 * rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(chain))), int)
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            counts, (paths[:, :-1], paths[:, 1:]), (weights / weights.sum())[:, None]
        )
        log_partition += np.log(weights.sum())
    posterior = crf.forward_backward(emissions, transitions, lengths)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transition_counts == pytest.approx(counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_item_with_zero_features_is_inferred_from_neighbours():
    labels = np.repeat(np.arange(60) % 2, 5)
    features = np.where(np.arange(300) % 5 == 2, 0.0, 2.0 * labels - 1)[:, None]
    labels[::7] = crf.UNKNOWN_LABEL
    weights, transitions = crf.fit(features, labels, np.full(60, 5), l2=0.1)
    emissions = weights * np.array([1, 0, 1, -1, 0, -1])
    marginals = crf.forward_backward(emissions, transitions, np.array([3, 3])).marginals
    assert marginals[1] > 0.9 and marginals[4] < 0.1


def test_score_is_length_weighted_mean_of_line_scores(spark):
    def generate_lines(generate_text, seed):
        return "\n".join(
            generate_text(10 * seed + i, 8 + 9 * i) for i in range(1 + seed % 4)
        )

    rows = [(n, generate_lines(prose if n % 2 else junk, n // 2)) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [(None, 1), (3, None), (5, 1), (999, 0)]
    model = fit_line_quality_model(
        documents(spark, rows + rows[:9]), frame(spark, labels, LABELS_SCHEMA)
    )

    mixed_text = "\n".join(
        [*(prose(500 + n, 40) for n in range(6)), *(junk(n, 20) for n in range(6))]
    )
    texts = [
        generate_lines(prose, 703),
        generate_lines(junk, 703),
        mixed_text,
        "Short line.\n" * 3000,
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_doc_id(
        model.score(documents(spark, enumerate(texts))), "score", "line_scores"
    )
    assert scores[0][0] > 0.95 and scores[1][0] < 0.05
    score, line_scores = scores[2]
    assert min(line_scores[:4]) > 0.9 and max(line_scores[-4:]) < 0.1
    line_lengths = [len(line.replace(" ", "")) for line in mixed_text.split("\n")]
    assert score == pytest.approx(np.average(line_scores, weights=line_lengths))
    for doc_id, text in enumerate(texts):
        score, line_scores = scores[doc_id]
        assert len(line_scores) == (text or "").count("\n") + 1
        assert 0 <= score <= 1 and (score == 0 or text.strip())


def test_model_fitted_without_labels_scores_one_half(spark):
    docs_df = documents(spark, [(1, prose(1, 30))])
    model = fit_line_quality_model(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert collect_by_doc_id(model.score(docs_df), "score") == {1: 0.5}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scores = collect_by_doc_id(
        queries.quality_scores(spark, corpus_dir), "held_out", "predicted", "score"
    )
    assert all(row[0] == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(predicted == (score >= 0.3) for _, predicted, score in scores.values())
    labels = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    is_correct = [
        scores[doc_id][1] == label
        for doc_id, label in labels.items()
        if is_held_out(doc_id)
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in labels.items()]
    flipped_labels_table = pa.table({"doc_id": list(labels), "quality": flipped_labels})
    pq.write_table(flipped_labels_table, tmp_path / "labels.parquet")
    texts_table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_table, tmp_path / "documents.parquet")
    rerun_scores = collect_by_doc_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row[2] for doc_id, row in scores.items()}
    )
