"""Test the base statistics against reference SQL and the distances against the Jensen-Shannon formula."""

import math
import re

import pytest

from grantbook.llm import queries
from grantbook.llm.quality_rules import (
    LanguageReference,
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
    fit_references,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    run_reference_sql,
    read_table_rows,
)
from tests.support import assert_same_rows, executed_plan, frame

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def distance(p, q):
    kl_sum = sum(
        x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x
    )
    return pytest.approx(math.sqrt(kl_sum / 2))


def test_quality_verdicts_match_reference_sql_and_labels(spark, corpus_dir):
    report_df = queries.quality_verdicts(spark, corpus_dir)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    expected = run_reference_sql("base_quality_statistics", docs_df)
    assert_same_rows(
        [row[: len(BASE_COLUMNS) + 1] for row in rows_by_id.values()], expected
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(report_df))

    labels = read_table_rows(corpus_dir, "labels", "doc_id", "quality")
    for quality, min_keep_rate, max_keep_rate in ((0, 0, 0.1), (1, 0.99, 1)):
        labelled_rows = [
            rows_by_id[doc_id] for doc_id, label in labels if label == quality
        ]
        kept_flags = [row.kept for row in labelled_rows if not row.base_failed]
        assert min_keep_rate <= sum(kept_flags) / len(kept_flags) <= max_keep_rate


def test_base_statistics_match_reference_sql_on_edge_cases(spark):
    repeated_ngram_text = prose(1, 40) + " a b c d e x a b c d e " + prose(2, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b " * 20_000,
        "x\n \nx\n \nx\r\nx",
        "#*$%&|<>@!",
    ]
    texts += [" ".join(repeated_ngram_text.split()[start:]) for start in (5, 6, 7)] + [
        prose(3, 9),
        prose(3, 10),
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = apply_quality_rules(docs_df, references=[])
    assert_same_rows(
        result_df.select("doc_id", *BASE_COLUMNS),
        run_reference_sql("base_quality_statistics", docs_df),
    )
    assert result_df.where("kept = base_failed").isEmpty()


def test_distances_use_nearest_reference_and_are_null_for_short_texts(spark):
    near_reference = LanguageReference(
        "xx", [0.2, 0.7, 0.05, 0.0, 0.05, 0.0], {"the": 0.3, "of": 0.1}
    )
    far_reference = LanguageReference(
        "yy", [0.0, 0.0, 0.0, 1.0, 0.0, 0.0], {"der": 0.9}
    )
    rules = QualityRules(min_characters_to_compare=20, min_words_to_compare=5)
    docs_df = documents(spark, [(1, "the Cat, the 42 #ögß"), (2, "the Cat, the 42")])
    result_df = apply_quality_rules(docs_df, [far_reference, near_reference], rules)
    char_distribution = [count / 20 for count in (4, 11, 1, 2, 1, 1)]
    assert collect_by_doc_id(result_df, "character_distance", "word_distance") == {
        1: (
            distance(char_distribution, near_reference.characters),
            distance([0.4, 0, 0.6], [0.3, 0.1, 0.6]),
        ),
        2: (None, None),
    }


def test_fit_references_aggregates_all_documents_per_language(spark):
    rows = [
        ("en", "aa aa bb"),
        ("en", "aa cc bb"),
        ("en", "AAAAAAAA"),
        (None, "zz"),
        ("de", ""),
    ]
    docs_df = frame(spark, [*rows, ("fr", "x")], "lang string, text string")
    assert fit_references(docs_df, common_words=2, min_language_share=0.3) == [
        LanguageReference("en", [0.25, 0.75, 0, 0, 0, 0], {"aa": 3 / 7, "bb": 2 / 7})
    ]


def test_drops_low_quality_text_regardless_of_language_column(spark):
    words = prose(0, 120).split()
    # Synthetic low-quality text.
    low_quality_texts = [
        "### ".join(words),
        " ".join(words).upper(),
        " | ".join(w for w in words if len(w) > 4),
    ]
    clean_texts = [prose(seed, 10 + 7 * seed) for seed in range(40)]
    languages = ["en"] * 38 + [None, "de"] + ["en"] * 3
    docs_df = frame(
        spark,
        zip(languages, clean_texts + low_quality_texts),
        "lang string, text string",
    )
    assert_same_rows(drop_low_quality(docs_df), list(zip(languages, clean_texts)))


def test_rare_language_is_scored_against_its_own_reference(spark, as_on_a_cluster):
    # Synthetic data: a rare language with no vocabulary overlap with the main one, plus low-quality text.
    rare_texts = [
        prose(seed, 300).translate(str.maketrans("aeiou", "yuaie")) for seed in range(4)
    ]
    clean_rows = [("xx", text) for text in rare_texts[:3]] + [
        ("en", prose(n, 30)) for n in range(4500)
    ]
    docs_df = frame(
        spark,
        [*clean_rows, ("xx", rare_texts[3].upper()), ("yy", " ")],
        "lang string, text string",
    )
    assert_same_rows(drop_low_quality(docs_df), clean_rows)

    references = fit_references(docs_df)
    assert [reference.language for reference in references] == ["en", "xx", "yy"]
    expected = apply_quality_rules(docs_df.where("lang = 'xx'"), references).collect()
    assert_same_rows(
        apply_quality_rules(docs_df).where("lang = 'xx'"), list(map(tuple, expected))
    )


def test_reference_without_common_words_exempts_only_its_own_language(spark):
    char_distribution = [0.15, 0.82, 0.015, 0.0, 0.015, 0.0]
    references = [
        LanguageReference("en", char_distribution, {"a": 0.3}),
        LanguageReference("xx", char_distribution, {}),
    ]
    keywords = " ".join(word for word in prose(0, 400).split() if len(word) > 4)
    docs_df = frame(
        spark, zip(["en", "xx", None], [keywords] * 3), "lang string, text string"
    )
    assert_same_rows(drop_low_quality(docs_df, references), [("xx", keywords)])
