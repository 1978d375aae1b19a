"""Recursive bucketing for the chosen-path similarity join, vectorized over a batch of buckets.

Each bucket is identified by a hash of its token path. Membership is stored in parallel arrays:
`rows` indexes the token matrix, and `paths` holds the corresponding path hashes.
"""

import math
from dataclasses import dataclass

import numpy as np

from fleetlens.llm.arrays import mix64, local_indices, run_start_mask
from fleetlens.operators.components import merge_roots

SIGNATURE_LENGTH = 128

# Reject pairs whose token match count is more than this many standard deviations below the count
# expected at the threshold.
_MARGIN = 4.5


@dataclass(frozen=True)
class ChosenPaths:
    """Candidate search that splits buckets larger than `bucket_limit`, up to `max_depth` times."""

    threshold: float
    bucket_limit: int
    max_depth: int

    def runs_for(self, recall: float) -> int:
        """Return the minimum number of runs needed to reach `recall` for pairs at the threshold.

        The buckets containing a pair form a branching process. Its extinction probability by
        `max_depth` is averaged over the binomial distribution of the pair's token match count.
        """
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        match_pmf = self.threshold**match_counts * (1 - self.threshold) ** (
            SIGNATURE_LENGTH - match_counts
        )
        match_pmf = match_pmf * [
            float(math.comb(SIGNATURE_LENGTH, n)) for n in match_counts
        ]
        extra_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros(SIGNATURE_LENGTH + 1)
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - match_counts / SIGNATURE_LENGTH * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        for num_runs in range(1, 10_000):
            if match_pmf @ miss_prob**num_runs <= 1 - recall:
                return num_runs
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {self.threshold}"
        )

    def split(
        self, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each path with the set's tokens at the positions sampled for its bucket."""
        num_branches = (1 / self.threshold + (mix64(paths) >> 32) / 2**32).astype(
            np.int64
        )
        branches = mix64(
            np.repeat(mix64(paths), num_branches)
            + local_indices(num_branches).view(np.uint64)
        )
        rows = np.repeat(rows, num_branches)
        return rows, mix64(
            branches + tokens[rows, branches % SIGNATURE_LENGTH].view(np.uint16)
        )

    def connect(
        self,
        tokens: np.ndarray,
        rows: np.ndarray,
        paths: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Process buckets from `depths` onward; return the lowest index in each row's component."""
        roots = np.arange(len(tokens))
        frontier = (rows[:0], paths[:0])
        for depth in range(depths.min(initial=self.max_depth), self.max_depth + 1):
            new_members = rows[depths == depth], paths[depths == depth]
            roots, frontier = self._level(
                tokens, roots, *map(np.append, frontier, new_members), depth
            )
        return roots

    def _level(
        self,
        tokens: np.ndarray,
        roots: np.ndarray,
        rows: np.ndarray,
        paths: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Compare pairs in small buckets and split large ones, skipping single-component buckets."""
        order = np.argsort(paths, kind="stable")
        rows, paths = rows[order], paths[order]
        is_bucket_start = run_start_mask(paths)
        bucket_ids = np.cumsum(is_bucket_start) - 1
        first_rows = rows[is_bucket_start][bucket_ids]
        # Splitting cannot separate near duplicates. Linking each row to its bucket's first row
        # connects them in linear time.
        roots = self._link(tokens, roots, rows, first_rows)
        is_unresolved = (
            np.bincount(bucket_ids, roots[rows] != roots[first_rows])[bucket_ids] > 0
        )
        is_large = np.bincount(bucket_ids)[bucket_ids] > self.bucket_limit

        small_idx = np.flatnonzero(is_unresolved & ~is_large)
        large_idx = np.flatnonzero(is_unresolved & is_large)
        for shift in range(1, self.bucket_limit):
            left = small_idx[:-shift][
                bucket_ids[small_idx[:-shift]] == bucket_ids[small_idx[shift:]]
            ]
            roots = self._link(tokens, roots, rows[left], rows[left + shift])
        if depth == self.max_depth:
            roots = merge_roots(roots, rows[large_idx], first_rows[large_idx])
            large_idx = large_idx[:0]
        return roots, self.split(tokens, rows[large_idx], paths[large_idx])

    def _link(
        self, tokens: np.ndarray, roots: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        expected_matches = SIGNATURE_LENGTH * self.threshold
        min_matches = expected_matches - _MARGIN * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        unlinked = np.flatnonzero(roots[left] != roots[right])
        candidates = unlinked[
            (tokens[left[unlinked]] == tokens[right[unlinked]]).sum(axis=1)
            >= min_matches
        ]
        return merge_roots(roots, left[candidates], right[candidates])
