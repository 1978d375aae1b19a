"""Tests for the executor-side array helpers, checked against pure Python references."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.arrays import split_batches
from fleetlens.llm.crf import fit_crf, compute_marginals
from fleetlens.llm.viterbi import PackedSequences, viterbi
from fleetlens.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab é\x00\n\t\u00a0", max_size=30), max_size=6)


def is_same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
def test_word_splitting_and_hashing_match_reference(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = Words(pa.array(["skipped", *texts], pa.string())[1:])
    flat_words = sum(expected, [])
    assert actual.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in actual.encoded().to_pylist()] == flat_words
    assert is_same_grouping(actual.hashes().tolist(), flat_words)
    shingles = [
        tuple(w[i : i + 3]) for w in expected if w for i in range(max(len(w) - 2, 1))
    ]
    assert is_same_grouping(actual.shingles(3)[0].tolist(), shingles)


@given(TEXTS, st.integers(1, 40))
def test_split_batches_preserves_texts_and_order(texts, batch_size):
    batches = split_batches([pa.array(texts, pa.string())], batch_size)
    assert [text for batch in batches for text in batch.to_pylist()] == texts


def compute_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    n_labels, length = scores.shape
    return {
        path: sum(scores[label, n] for n, label in enumerate(path))
        + sum(transitions[pair] for pair in itertools.pairwise(path))
        for path in itertools.product(range(n_labels), repeat=length)
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = rng.normal(size=(3, lengths.sum()))
    matrix = rng.normal(size=(3, 3))
    for transitions, transition_matrix in [
        (matrix, matrix),
        (0.7, 0.7 * (np.eye(3) - 1)),
    ]:
        path_scores = [
            compute_path_scores(emissions, transition_matrix)
            for emissions in np.hsplit(scores, lengths.cumsum())
        ]
        expected = [
            label for paths in path_scores for label in max(paths, key=paths.get)
        ]
        assert viterbi(scores, lengths, transitions).tolist() == expected


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 5])
    scores = rng.normal(size=(2, 10))
    transitions = rng.normal(size=(2, 2))
    expected_marginals = []
    expected_transitions = np.zeros((2, 2))
    for emissions in np.hsplit(scores, [4, 5]):
        paths = compute_path_scores(emissions, transitions)
        weights = np.exp(list(paths.values())) / np.exp(list(paths.values())).sum()
        expected_marginals += list(weights @ np.array(list(paths)))
        for path, weight in zip(paths, weights):
            for pair in itertools.pairwise(path):
                expected_transitions[pair] += weight
    actual = compute_marginals(scores, PackedSequences(lengths), transitions)
    assert actual[0] == pytest.approx(expected_marginals)
    assert actual[1] == pytest.approx(expected_transitions)


def test_crf_labels_ambiguous_element_from_context():
    sequences = [[["good"], ["unclear"], ["good"]], [["bad"], ["unclear"], ["bad"]]]
    model = fit_crf(sequences * 20, [[True] * 3, [False] * 3] * 20)
    assert model.decode([*sequences, []]).tolist() == [True] * 3 + [False] * 3
