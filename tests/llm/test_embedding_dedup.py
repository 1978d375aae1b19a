"""Tests for embedding deduplication, checked against all-pairs cosine similarity."""

import math

import numpy as np

from fleetlens.llm.binary_codes import fit_index, learn_rotation, l2_normalize
from fleetlens.llm.embedding_dedup import find_duplicate_embeddings
from tests.llm.corpus import collect_by_id, make_df, brute_force_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected(
    spark, vectors: np.ndarray, labels: list[int], **options
) -> tuple[dict, dict]:
    is_similar = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    vectors_df = make_df(
        spark, list(zip(range(len(labels)), vectors.tolist(), labels)), SCHEMA
    )
    actual = collect_by_id(
        find_duplicate_embeddings(vectors_df, **options), "n_links", "component_id"
    )
    return actual, brute_force_components(
        list(range(len(labels))), lambda a, b: is_similar[a, b]
    )


def test_high_recall_above_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(400, 64)))
    above, below = (rotate_vectors(base, cosine, rng) for cosine in (0.9301, 0.9299))
    vectors = np.vstack([base, 3 * above, below, base])
    actual, expected = get_actual_and_expected(spark, vectors, [0] * 1200 + [1] * 400)
    assert all(actual[n][0] <= expected[n][0] for n in expected)
    assert sum(n_links for n_links, _ in expected.values()) == 800
    assert sum(n_links for n_links, _ in actual.values()) >= 0.98 * 800


def test_dense_cluster_spanning_tiles_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    cluster = rotate_vectors(l2_normalize(np.ones((120, 32))), 0.995, rng)
    vectors = np.vstack(
        [rng.normal(size=(150, 32)), cluster, np.tile(cluster[0], (40, 1))]
    )
    actual, expected = get_actual_and_expected(spark, vectors, [0] * 310, tile_rows=32)
    assert expected[309] == (159, 150)
    assert actual == expected


def test_invalid_or_incomparable_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [(31, [1e300, 2e300], 1), (None, [1.0, 2.0], 1)]
    vectors_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS n_links"
    )
    actual = collect_by_id(
        find_duplicate_embeddings(vectors_df), "n_links", "component_id", "kept"
    )
    singletons = {n: (0, n, True) for n in [*range(12), 20, 21, 22]}
    assert actual == {**singletons, 30: (1, 30, True), 31: (1, 30, False)}


def test_empty_input_produces_no_components(spark):
    assert find_duplicate_embeddings(make_df(spark, [], SCHEMA)).collect() == []


def test_learned_rotation_balances_bits_and_reduces_quantization_error():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = learn_rotation(vectors, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(vectors @ rotation).sum()
        > 1.02 * np.abs(vectors @ random_rotation).sum()
    )
    assert np.abs((vectors @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


def test_key_bits_grow_with_dataset_size_and_shrink_to_meet_recall():
    rng = np.random.default_rng(3)
    uniform_vectors = l2_normalize(rng.normal(size=(1000, 32)))
    clustered_vectors = rotate_vectors(l2_normalize(np.ones((1000, 32))), 0.97, rng)
    small_index, large_index = (
        fit_index(uniform_vectors, 0.93, 0.99, size, 64) for size in (1000, 100_000)
    )
    clustered_index = fit_index(clustered_vectors, 0.93, 0.99, 100_000, 64)
    assert max(small_index.key_bits, clustered_index.key_bits) < large_index.key_bits
    assert min(small_index.recall, large_index.recall, clustered_index.recall) >= 0.99
