"""Tests for language identification on held-out and mixed-language texts."""

import pytest

from fleetlens.llm.jobs import document_languages
from fleetlens.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
RESULT_COLUMNS = ("lang_pred", "score", "spans")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(300, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        (None, generate_text(50, 1), None),
        (1, None, "en"),
        (2, "12 34", "digits"),
    ]
    return train_language_model(make_df(spark, rows, SCHEMA))


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    held_out_matches = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert 0.2 < len(held_out_matches) / len(rows) < 0.3
    assert sum(held_out_matches) / len(held_out_matches) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_spans_align_with_language_switches(spark, model):
    segments = [
        ("fr", generate_text(30, 50, "fr")),
        ("en", generate_text(70, 51)),
        ("ru", generate_text(1, 52, "ru")),
    ]
    text = "  " + "\n".join(segment for _, segment in segments)
    text_with_foreign_word = f"{generate_text(20, 53)} {generate_text(1, 54, 'de')} 1234 {generate_text(20, 55)}"
    actual = collect_by_id(
        identify_languages(
            make_documents_df(spark, ["é", text, text_with_foreign_word]), model
        ),
        *RESULT_COLUMNS,
    )
    lang, score, spans = actual[1]
    assert [(span.lang, text[span.start : span.end]) for span in spans] == segments
    assert lang == "en"
    assert score == pytest.approx(
        len(segments[1][1].replace(" ", "")) / len("".join(text.split()))
    )
    assert [span.lang for span in actual[2][2]] == [
        "en"
    ], "one word does not pay for two switches"


def test_texts_without_letters_and_in_unknown_scripts(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 ... 😀 ²",
        "日本語",
        generate_text(100_000, 60, "de"),
        "a" * 200_000,
    ]
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model), *RESULT_COLUMNS
    )
    assert model.languages == sorted(SYLLABLES)
    assert [actual[doc_id] for doc_id in range(4)] == [("und", 0.0, [])] * 4
    assert actual[4][:2] == ("de", 0.0)
    assert actual[5][:2] == ("de", 1.0)
    assert actual[6][0] in ("de", "en", "fr")


def test_duplicate_rows_column_name_collisions_and_empty_tables(spark, model):
    docs_df = make_df(spark, [(None, generate_text(9, 70, "fr"), "en")] * 2, SCHEMA)
    docs_df = docs_df.selectExpr("*", "'x' AS score", "'y' AS _result")
    actual = identify_languages(docs_df, model).collect()
    assert [(row.lang, row.lang_pred, row["_result"]) for row in actual] == [
        ("en", "fr", "y")
    ] * 2
    empty_df = make_df(spark, [], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    untrained_predictions = identify_languages(
        docs_df, train_language_model(empty_df)
    ).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in untrained_predictions] == [
        ("und", 0.0, [])
    ] * 2
