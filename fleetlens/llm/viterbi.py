"""Vectorised Viterbi decoding for batches of sequences."""

from collections.abc import Iterator

import numpy as np

from fleetlens.llm.arrays import lengths_to_offsets, local_indices


class PackedSequences:
    """Sequences packed in time-major order, so one array operation advances them all by a step.

    Input element i is stored at index `slots[i]`.
    """

    def __init__(self, lengths: np.ndarray):
        length_rank = np.empty(len(lengths), np.int64)
        length_rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        positions = local_indices(lengths)
        step_offsets = lengths_to_offsets(np.bincount(positions))
        self.slots = step_offsets[positions] + np.repeat(length_rank, lengths)
        self._bounds = memoryview(step_offsets)

    def steps(self, direction: int = 1) -> Iterator[tuple[slice, slice]]:
        """Yield (current, next) slices for each time step, iterating forwards or backwards.

        The current slice only covers elements that have a successor.
        """
        for position in range(len(self._bounds) - 2)[::direction]:
            start, next_start, next_end = self._bounds[position : position + 3]
            yield slice(start, start + next_end - next_start), slice(
                next_start, next_end
            )

    def arrange(self, scores: np.ndarray) -> np.ndarray:
        """Return a copy of a (labels, elements) matrix in packed order."""
        packed = np.empty(scores.shape, scores.dtype)
        for packed_row, row in zip(packed, scores):
            packed_row[self.slots] = row
        return packed


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray | float
) -> np.ndarray:
    """Return each element's label on its sequence's highest-scoring path; lower labels win ties.

    `scores` has one row per label and one column per element. `transitions[a, b]` is the score for
    a transition from label a to label b. A scalar is treated as a uniform penalty for any label
    change, which makes the run time linear rather than quadratic in the number of labels.
    """
    sequences = PackedSequences(lengths)
    path_scores = sequences.arrange(scores)
    if np.ndim(transitions):
        for step, next_step in sequences.steps():
            path_scores[:, next_step] += (
                path_scores[:, None, step] + transitions[:, :, None]
            ).max(axis=0)
    else:
        for step, next_step in sequences.steps():
            step_scores = path_scores[:, step]
            path_scores[:, next_step] += np.maximum(
                step_scores - step_scores.max(axis=0), -transitions
            )
        transitions = (np.eye(len(scores), dtype=scores.dtype) - 1) * transitions
    labels = path_scores.argmax(axis=0)
    for step, next_step in sequences.steps(-1):
        labels[step] = (
            path_scores[:, step] + transitions.take(labels[next_step], axis=1)
        ).argmax(axis=0)
    return labels[sequences.slots]
