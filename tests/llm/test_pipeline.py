"""Tests for the corpus pipeline stages, run individually and in sequence."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from grantbook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, prose
from tests.support import frame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = prose(100, 12)
ITEM = prose(101, 30)
LONG = prose(102, 3000)

TEXTS = {
    **{n: f"{NOTICE}\n{prose(n, 80)}" for n in range(5)},
    5: LONG,
    6: LONG,
    7: LONG + " Appended.",
    8: f"{prose(8, 60)} {ITEM}",
    # Intentionally low-quality synthetic text.
    9: NOTICE + "\n" + "### ".join(prose(9, 200).split()),
    10: "Too short.",
    11: None,
}


def table(spark, rows):
    return frame(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS.items()).write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = frame(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_retains_expected_documents(spark, data_dir):
    docs_df = table(spark, TEXTS.items())
    retained_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == table(spark, []).dtypes
        assert docs_df.where("n_chars != length(text)").isEmpty()
        retained_ids.append(sorted(collect_by_doc_id(docs_df, "text")))
    assert retained_ids == [[*range(9)], [*range(9)], [*range(6), 8], [*range(6)]]


def test_full_pipeline_tokenizes_cleaned_texts(spark, data_dir, merging_encoder):
    texts = {**{n: prose(n, 80) for n in range(4)}, 4: TEXTS[4], 5: LONG}
    expected = {
        doc_id: merging_encoder.encode_ordinary(text) for doc_id, text in texts.items()
    }
    result = collect_by_doc_id(
        corpus_pipeline.run(spark, data_dir), "token_ids", "n_tokens"
    )
    assert result == {doc_id: (ids, len(ids)) for doc_id, ids in expected.items()}


def test_tokenize_stage_verifies_round_trip(spark, data_dir, merging_encoder):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, LONG]))
    docs_df = table(spark, texts.items()).withColumn("decoded", lit("extra"))
    result_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert "text" not in result_df.columns
    assert collect_by_doc_id(result_df, "token_ids", "round_trip_ok", "decoded") == {
        doc_id: (merging_encoder.encode_ordinary(text or ""), True, "extra")
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [3, 11, 6, 11, 11], strict=True)),
)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, stage, n_kept):
    extra_columns = dict.fromkeys(
        "kept kept_text dropped_lines fingerprint contaminated id row".split()
    )
    docs_df = table(
        spark, [*enumerate(EDGE_CASE_TEXTS), (1, LONG), (1, LONG), (None, LONG)]
    )
    docs_df = docs_df.withColumns({name: lit("extra") for name in extra_columns})
    docs_df = docs_df.withColumn("lang", lit(None).cast("string"))
    rows = stage(spark, docs_df, data_dir).select(*extra_columns).collect()
    assert rows == [("extra",) * len(extra_columns)] * n_kept
    assert stage(spark, table(spark, []), data_dir).collect() == []
