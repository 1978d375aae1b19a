"""Tests for the five pipeline stages, using a corpus with a synthetic case for each."""

import pytest

import corpus_pipeline
from fleetlens.sources.scratch import materialize_as_table
from tests.llm.corpus import collect_by_id, replace_words, make_df, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(60, 100)
QUESTION = generate_text(15, 101)
CLEAN_DOCS = {n: generate_text(120, n, ("en", "fr")[n % 2]) for n in range(20)}
EDGE_CASE_DOCS = {
    30: None,
    31: "12 34 !!",
    32: "日本語のテキスト",
    40: CLEAN_DOCS[0],
    41: replace_words(CLEAN_DOCS[2], 1, 0),
    50: f"{generate_text(80, 50)}\n{PASSAGE}",
    51: f"{PASSAGE}\n{generate_text(80, 51)}",
    52: PASSAGE,
    60: f"{generate_text(80, 60)} {QUESTION.upper()}",
}


@pytest.fixture
def stage_outputs(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's materialized output."""
    outputs = []

    def materialize_and_record(df):
        outputs.append(materialize_as_table(df))
        return outputs[-1]

    def run_pipeline(docs_df):
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = make_df(spark, [(1, QUESTION)], "item_id long, text string")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        assert corpus_pipeline.run(spark, str(tmp_path)) is outputs[-1]
        return outputs

    monkeypatch.setattr(corpus_pipeline, "materialize_as_table", materialize_and_record)
    return run_pipeline


def test_each_stage_drops_only_expected_documents(spark, stage_outputs):
    rows = [
        (n, text, ("en", "fr")[n % 2], "web", len(text))
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [
        (n, text, None, None, text and len(text)) for n, text in EDGE_CASE_DOCS.items()
    ]
    rows += [rows[3], (None, generate_text(50, 70), "en", "web", None)]
    docs_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "7 AS score", "7 AS rest", "7 AS `n.hit`"
    )
    *filtered_dfs, packed_df = stage_outputs(docs_df)

    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    ids_by_stage = [
        {row.doc_id for row in df.collect()}
        for df in [docs_df, *filtered_dfs, packed_df]
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{30, 31, 32}, {40, 41, None}, {52}, {60}, set()]
    expected_texts = {**CLEAN_DOCS, 50: EDGE_CASE_DOCS[50], 51: generate_text(80, 51)}
    actual = collect_by_id(filtered_dfs[-1], "text", "n_chars", "score", "rest")
    assert actual == {
        doc_id: (text, len(text), 7, 7) for doc_id, text in expected_texts.items()
    }


def test_empty_input_produces_empty_stage_outputs(spark, stage_outputs):
    assert [df.count() for df in stage_outputs(make_df(spark, [], SCHEMA))] == [0] * 5


def test_language_filter_without_labels_drops_only_documents_without_letters(spark):
    docs_df = make_df(
        spark,
        [(n, EDGE_CASE_DOCS[n], None, None, None) for n in (30, 31, 32, 40)],
        SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert collect_by_id(filtered_df, "lang") == {32: None, 40: None}
