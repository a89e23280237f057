"""Tests for template-based benchmark decontamination. The questions are synthetic."""

import re

import pytest

from grantbook.llm import decontamination, queries
from grantbook.llm.templates import SlotType, TokenBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import frame

QUESTION_TEMPLATE = (
    "{0} buys {1} of flour at the market and gives {2} of it to {3}. Later {4} returns half of "
    "that flour to {5}. How much flour does {6} have at the end of the day?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12 kg", "3 kg", "Anna", "Anna", "Tom", "Tom"
)
SHORT_QUESTION = "Which river flows through the old capital?"
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, ""),
    (6, "the"),
]


def test_numbers_names_and_units_become_typed_slots():
    tokens = TokenBatch.of(
        ["The Straße: Ana ran 1,200.5km in two hours for $5, OK? 7", "m 漢字"]
    )
    slot_types = "LITERAL NAME NAME LITERAL NUMBER UNIT LITERAL NUMBER UNIT LITERAL UNIT NUMBER LITERAL"
    expected = [*slot_types.split(), "NUMBER", "LITERAL", "LITERAL", "LITERAL"]
    assert [SlotType(slot).name for slot in tokens.slots] == expected
    assert tokens.offsets.tolist() == [0, 14, 17]
    assert tokens.values[1] == TokenBatch.of(["STRASSE"]).values[0]


@pytest.mark.parametrize("filter_words", [decontamination.MAX_FILTER_WORDS, 1])
def test_flags_only_copies_and_reparameterised_items(
    spark, as_on_a_cluster, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    reparameterised = QUESTION_TEMPLATE.format(
        "Maria", "forty pounds", "7.5 pounds", "Li", "Li", "Maria", "Maria"
    )
    contaminated = {
        ORIGINAL_QUESTION: (7, False),
        f"{prose(1, 50_000)} {ORIGINAL_QUESTION}\n{prose(2, 30)}": (7, False),
        ORIGINAL_QUESTION.upper(): (7, False),
        re.sub(r"\W+", " \n", ORIGINAL_QUESTION.lower()): (7, False),
        ORIGINAL_QUESTION.replace("returns half", "then brings back half"): (7, False),
        " ".join(ORIGINAL_QUESTION.split()[5:20]): (7, False),
        reparameterised: (7, True),
        f"{reparameterised} {ORIGINAL_QUESTION} {SHORT_QUESTION}": (7, True),
        f"{prose(3, 20)} {SHORT_QUESTION.lower()}": (2, False),
    }
    clean = [
        QUESTION_TEMPLATE.format("Maria", "4 kg", "1 cup", "Li", "Omar", "Eva", "Paul"),
        QUESTION_TEMPLATE.format("Li", "4 kg", "1 kg", "Li", "Li", "Li", "Li"),
        " ".join(ORIGINAL_QUESTION.split()[5:15]),
        " ".join(reversed(ORIGINAL_QUESTION.split())),
        "Which river flows through",
        "the old capital?",
        "9 8 7 6 5 4 3 2 1 0 11 12 13 14 15 16",
        prose(4, 500),
        *EDGE_CASE_TEXTS,
    ]
    clean[:2] = [text.replace("at the market", "in town") for text in clean[:2]]
    docs_df = documents(spark, enumerate([*contaminated, *clean]))
    benchmark_df = frame(spark, BENCHMARK_ITEMS, "item_id int, text string")
    flagged_df = decontamination.flag_contamination(docs_df, benchmark_df)
    rows = collect_by_doc_id(
        flagged_df, "contaminated", "item_id", "reparameterised", "n_items", "coverage"
    )
    expected = [(True, *match) for match in contaminated.values()] + [
        (False, None, None)
    ] * len(clean)
    assert [rows[doc_id][:3] for doc_id in range(len(expected))] == expected
    assert rows[0][3:] == (1, 1.0) and rows[7][3] == 2
    assert rows[5][4] == 15 / len(ORIGINAL_QUESTION.split())


def test_flags_exact_copies_of_items_with_few_words(spark):
    questions = [
        "What is the mean of the numbers 12, 15, 18, 21, 24, 27, 30 and 33?",
        "What is 15% of $240?",
        NUMERIC_TEXT,
        "Miles are longer than which other measure?",
    ]
    copies = [
        f"{prose(n, 30)} Exercise 4: {text} Go on." for n, text in enumerate(questions)
    ]
    clean = [
        "What is 20% of $310?",
        "What is 15 kg of $240?",
        NUMERIC_TEXT.replace("8", "80"),
    ]
    docs_df = documents(spark, enumerate([*copies, *map(str.upper, questions), *clean]))
    benchmark_df = frame(spark, enumerate(questions), "item_id int, text string")
    flagged_df = decontamination.flag_contamination(docs_df, benchmark_df)
    expected = [(True, n, 1.0, False) for n in range(len(questions))] * 2
    expected += [(False, None, None, None)] * len(clean)
    rows = collect_by_doc_id(
        flagged_df, "contaminated", "item_id", "coverage", "reparameterised"
    )
    assert rows == dict(enumerate(expected))


def test_drops_contaminated_rows_by_text_not_id(spark):
    clean = [(1, prose(1, 40)), (None, prose(2, 40)), (2, None), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean,
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, SHORT_QUESTION),
        ],
    )
    benchmark_df = frame(
        spark,
        [(None, ORIGINAL_QUESTION), (1, SHORT_QUESTION)],
        "item_id long, text string",
    )
    actual = decontamination.drop_contaminated(docs_df, benchmark_df).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, clean))
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 7
    )


def test_report_flags_documents_with_13_gram_overlap(spark, corpus_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark = read_table_rows(corpus_dir, "benchmark", "text")
    benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in benchmark))
    texts = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in texts
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, corpus_dir), "contaminated"
        )
        == expected
    )
