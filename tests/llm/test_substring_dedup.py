"""Tests for substring deduplication, checked against a brute-force sliding-window scan."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm.jobs import repeated_passages
from fleetlens.llm.substring_dedup import (
    count_min_estimates,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_removed_positions(
    texts: list[str | None], window: int
) -> list[set[int]]:
    seen, removed_positions = set(), []
    for words in map(split, texts):
        removed_positions.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed_positions


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 20_000), (4, 1 << 20)])
def test_removed_spans_match_brute_force(spark, window, block_bytes):
    rng = random.Random(0)
    passage = generate_text(55, 0)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(40)]
    texts += [
        f"{generate_text(30, seed)}\n{passage}\t{generate_text(seed, -seed)}"
        for seed in range(1, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "spam " * 500,
        generate_text(50_000, 99) + f" {passage}",
        passage,
    ]
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), window, block_bytes=block_bytes
    )
    actual = collect_by_id(deduped_df, "text", "n_words", "n_removed", "removed_spans")
    for doc_id, removed_positions in enumerate(
        brute_force_removed_positions(texts, window)
    ):
        text, n_words, n_removed, spans = actual[doc_id]
        words = split(texts[doc_id])
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert {n for span in spans for n in range(*span)} == removed_positions
        assert split(text) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert removed_positions or text == texts[doc_id]


def test_deduplicates_in_id_order_preserving_whitespace_and_extra_columns(spark):
    rows = [
        (None, "p q r"),
        (9, "x\n\ny a  b c\tz "),
        (-1, "a b c"),
        (5, "p q r"),
        (5, "p q r"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr(
        "*", "array(1) AS block", "'i' AS `id`", "0 AS n_words", "2 AS `a.b`"
    )
    docs_df = docs_df.selectExpr(
        "*", "struct(timestamp_seconds(5) AS at, map(1, NULL) AS more) AS fetch"
    )
    actual = remove_duplicate_substrings(docs_df, 3).collect()
    assert actual[0].fetch == docs_df.first().fetch
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [(-1, "a b c"), (5, "p q r"), (5, ""), (9, "x\n\ny z "), (None, "")]
    )
    assert {(*row.block, row.id, row["a.b"], row.n_words > 0) for row in actual} == {
        (1, "i", 2, True)
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_id_spreads_across_partitions_with_deterministic_order(
    spark, settings, doc_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (doc_id, f"{generate_text(30, seed)} {generate_text(25, 0)}")
        for seed in range(1, 201)
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    unchanged_texts = []
    for block_bytes in (1000, 7000):
        deduped_df = remove_duplicate_substrings(docs_df, block_bytes=block_bytes)
        actual = deduped_df.selectExpr(
            "text", "n_removed", "spark_partition_id() AS task"
        ).collect()
        assert max(Counter(row.task for row in actual).values()) < 100
        unchanged_texts += [row.text for row in actual if row.n_removed == 0]
    assert len(unchanged_texts) == 2 and unchanged_texts[0] == unchanged_texts[1]


def test_empty_input_produces_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    unique_hashes = (
        np.random.default_rng(0).choice(2**32, 16_000, replace=False).astype(np.uint32)
    )
    hashes = np.concatenate([unique_hashes, unique_hashes[:100]])
    assert count_min_estimates(hashes, 4).min() >= 2
    estimates = count_min_estimates(hashes, 16)
    assert estimates[:100].min() >= 2
    assert (estimates[100:-100] >= 2).mean() < 0.03


def test_text_is_shuffled_once(spark, corpus_dir):
    result_df = repeated_passages(spark, corpus_dir)
    result_df.collect()
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
