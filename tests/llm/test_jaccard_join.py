"""Tests for the Chosen Path similarity join, checked against all-pairs Jaccard similarity."""

import numpy as np
import pytest

from fleetlens.llm.chosen_paths import SIGNATURE_LENGTH, ChosenPaths
from fleetlens.llm.jaccard_join import jaccard_join
from fleetlens.llm.links import in_tiles_with_mates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    make_df,
    brute_force_components,
    generate_text,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> dict:
    words = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in words
    ]

    def is_similar(a: int, b: int) -> bool:
        return (
            bool(shingles[a])
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
            >= threshold
        )

    return brute_force_components(list(range(len(texts))), is_similar)


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Capture the candidate rows that each join in the test sends to exact verification."""
    captured_dfs = []

    def tile_and_record(*args):
        captured_dfs.append(in_tiles_with_mates(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(
        "fleetlens.llm.jaccard_join.in_tiles_with_mates", tile_and_record
    )
    return captured_dfs


def test_links_and_clusters_match_brute_force(spark, corpus_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    ]
    chain = [generate_text(200, 1)]
    for step in range(6):
        chain.append(replace_words(chain[-1], 3, step))
    long_text = generate_text(60_000, 2)
    texts += [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_words(long_text, 500, 3),
        chain[0].upper(),
    ]
    expected = brute_force_jaccard_clusters(texts)
    assert expected[206] == (
        1,
        200,
    ), "the ends of the chain are joined only through its middle"
    actual = collect_by_id(
        jaccard_join(make_documents_df(spark, texts)), "n_links", "class_id", "kept"
    )
    assert actual == {
        doc_id: (*result, result[1] == doc_id) for doc_id, result in expected.items()
    }


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        words = generate_text(104, seed).split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    link_counts = collect_by_id(
        jaccard_join(make_documents_df(spark, texts)), "n_links"
    )
    assert [link_counts[doc_id] for doc_id in range(450)] == [1, 1, 0] * 150


@pytest.mark.parametrize("task_sets", [8, 1000])
def test_cluster_exceeding_bucket_and_tile_limits_keeps_all_links(spark, task_sets):
    original = generate_text(150, 0)
    texts = [replace_words(original, 1 + seed % 3, seed) for seed in range(90)] + [
        original
    ] * 60
    limits = {
        "bucket_limit": 4,
        "max_depth": 5,
        "task_sets": task_sets,
        "tile_rows": 16,
    }
    joined_df = jaccard_join(make_documents_df(spark, texts), **limits)
    expected = brute_force_jaccard_clusters(texts)
    assert len({n_links for n_links, _ in expected.values()}) > 5
    assert collect_by_id(joined_df, "n_links", "class_id") == expected


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, tiled
):
    original = generate_text(200, 0)
    texts = [replace_words(original, 1, seed) for seed in range(400)] + [
        replace_words(original, 4, 400)
    ]
    joined_df = jaccard_join(make_documents_df(spark, texts), tile_rows=16)
    assert collect_by_id(
        joined_df, "n_links", "class_id"
    ) == brute_force_jaccard_clusters(texts)
    assert (
        tiled[0].count() == 400 + 26
    ), "only the one outsider meets the 25 parts of the others"
    assert tiled[0].selectExpr("spark_partition_id()").distinct().count() > 4


def test_long_chain_replicates_each_text_only_to_neighbouring_tiles(spark, tiled):
    words = generate_text(8 * 600 + 100, 0).split()
    texts = [" ".join(words[8 * step : 8 * step + 100]) for step in range(600)]
    joined_df = jaccard_join(make_documents_df(spark, texts), tile_rows=4)
    assert collect_by_id(
        joined_df, "n_links", "class_id"
    ) == brute_force_jaccard_clusters(texts)
    assert (
        tiled[0].count() < 600 * 15
    ), "meeting each of the 150 parts would be ten times as much"


def test_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text = generate_text(30, 0)
    rows = [(-5, text), (-5, text), (2**62, text), (None, text), (7, None), (7, None)]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.selectExpr(
        "*", "1 AS id", "2 AS tokens", "3 AS class_id", "4 AS fingerprint"
    )
    actual = collect_by_id(jaccard_join(docs_df), "n_links", "class_id")
    assert actual == {-5: (1, -5), 2**62: (1, -5), 7: (0, 7)}


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_run_count_increases_with_recall_and_depth():
    deep = ChosenPaths(0.8, 64, 9)
    shallow = ChosenPaths(0.8, 64, 3)
    assert max(deep.runs_for(0.9), shallow.runs_for(0.999)) < deep.runs_for(0.999)
    assert ChosenPaths(1.0, 64, 9).runs_for(0.999) == 1


@pytest.mark.parametrize("recall", [0.7, 0.95])
def test_run_count_achieves_target_recall(recall):
    rng = np.random.default_rng(0)
    paths = ChosenPaths(0.8, 64, 9)
    n_pairs = 3000
    left, replacements = rng.integers(
        1 << 15, size=(2, n_pairs, SIGNATURE_LENGTH), dtype=np.int16
    )
    n_runs, leaf_hashes = paths.runs_for(recall), []
    for tokens in (left, np.where(rng.random(left.shape) < 0.8, left, replacements)):
        rows = np.arange(n_pairs).repeat(n_runs)
        path_hashes = np.arange(n_pairs * n_runs, dtype=np.uint64)
        for _ in range(paths.max_depth):
            rows, path_hashes = paths.split(tokens, rows, path_hashes)
        leaf_hashes.append(path_hashes)
    actual_recall = len(set(rows[np.isin(leaf_hashes[1], leaf_hashes[0])])) / n_pairs
    assert recall - 0.01 < actual_recall < (recall + 1) / 2
