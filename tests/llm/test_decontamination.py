"""Tests for benchmark contamination detection, checked against a brute-force n-gram scan."""

import random
import re
import string

import pytest

from fleetlens.llm import decontamination
from fleetlens.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(len(item := split(item)), 10)
        ngrams = {
            tuple(item[n : n + ngram_size])
            for n in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_contaminated_spans_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(
            decontamination, "broadcast_if_small", lambda df: df.hint("merge")
        )
    rng = random.Random(0)
    question = generate_text(30, 0).split()
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(5, 14)))) for n in range(2, 14)
    ]
    items += [(100, " ".join(question))] * 2 + [
        (20, "Été"),
        (21, "two blanks"),
        (22, None),
    ]
    items += [(23, "?!"), (None, "one")]
    texts = [" ".join(rng.choices("abAB", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "été", "ÉTé", " ".join(question[:9])]
    texts += ["_-".join(question[20:]).upper()]
    texts += [
        f"{generate_text(20_000, 1)} {' '.join(question[3:17])} {generate_text(5, 2)}"
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_df(spark, items, ITEMS_SCHEMA)
    )
    actual = collect_by_id(result_df, "n_words", "n_hit", "hit_spans", "item_ids")
    for doc_id, text in enumerate(texts):
        n_words, n_hit, spans, item_ids = actual[doc_id]
        hit_positions = {n for span in spans for n in range(*span)}
        assert (n_words, hit_positions, item_ids) == brute_force_contamination(
            text, items
        )
        assert n_hit == len(hit_positions)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x y z"), (None, "a b"), (None, None)]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr(
        "*", "7 AS _doc", "7 AS _HITS", "7 AS words", "7 AS n_hit"
    )
    actual = find_contamination(
        docs_df, make_df(spark, [(4, "A, b")], ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.text or "", row.n_hit) for row in actual) == [
        ("", 0),
        ("a b", 2),
        ("a b c", 2),
        ("a b c", 2),
        ("x y z", 0),
    ]
    assert {(row["_doc"], row["_HITS"], row.words) for row in actual} == {(7, 7, 7)}


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == {0: (2, 0, [])}
