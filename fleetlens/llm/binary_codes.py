"""Binary quantization of unit vectors and multi-index hashing for Hamming neighbour search.

The codes follow Gong and Lazebnik, "Iterative Quantization" (2011). The hash tables follow Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 20
_NUM_PROBES = 2000
_MAX_KEY_BITS = 31
_PREFIX_BITS = 128


@dataclass(frozen=True)
class CodeIndex:
    """Multi-index hash that splits each binary code into `tables` keys of `key_bits` bits.

    Two vectors are a candidate pair if they share a key and their code prefixes are within Hamming
    distance `radius`. `recall` is the fraction of similar calibration pairs meeting these criteria.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int = _PREFIX_BITS
    recall: float = 1.0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in every hash table."""
        bits = (vectors - self.centre) @ self.projection[
            :, : self.tables * self.key_bits
        ] > 0
        bit_weights = 1 << np.arange(self.key_bits, dtype=np.int32)
        return bits.reshape(len(vectors), self.tables, self.key_bits) @ bit_weights

    def heads(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's code prefix, packed into 64-bit integers."""
        bits = (vectors - self.centre) @ self.projection[:, :_PREFIX_BITS] > 0
        return np.packbits(bits, axis=1).view(np.int64)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Hamming distances between two arrays of packed code prefixes."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow, leaving zero vectors unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = np.ldexp(vectors, -np.frexp(max_abs)[1])
    return scaled / np.where(
        max_abs > 0, np.linalg.norm(scaled, axis=1, keepdims=True), 1
    )


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation that reduces quantization error, from a random initialization.

    Alternates between sign quantization and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray,
    threshold: float,
    target_recall: float,
    max_group_size: int,
    max_tables: int,
) -> CodeIndex:
    """Train codes on half of a sample of unit vectors and tune the hash tables on the other half.

    The initial key length leaves a few vectors per bucket for the largest group. It is reduced
    until at most `max_tables` tables reach the target recall. Codes with more bits than the vector
    dimension concatenate several rotations. The fallback, zero-bit keys, always has full recall.
    """
    rng = np.random.default_rng(0)
    training = sample[::2]
    held_out = sample[1::2][:_NUM_PROBES]
    centre = training.sum(axis=0) / max(len(training), 1)
    pair_sets = (
        _build_calibration_pairs(held_out, threshold, rng) if len(held_out) else []
    )
    projection = np.empty((sample.shape[1], 0))
    initial_key_bits = (
        min(max(max_group_size.bit_length() - 2, 1), _MAX_KEY_BITS) if pair_sets else 0
    )

    for key_bits in range(initial_key_bits, 0, -1):
        for num_tables in sorted(
            {math.ceil(max_tables / 2**exponent) for exponent in range(5)}
        ):
            while projection.shape[1] < max(num_tables * key_bits, _PREFIX_BITS):
                projection = np.hstack(
                    [projection, learn_rotation(training - centre, rng)]
                )
            index = CodeIndex(centre, projection, num_tables, key_bits)
            collisions = [
                index.keys(left) == index.keys(right) for left, right in pair_sets
            ]
            recalls = np.min(
                [np.logical_or.accumulate(mask, axis=1).mean(0) for mask in collisions],
                axis=0,
            )
            if recalls[-1] >= target_recall:
                num_tables = int(np.argmax(recalls >= target_recall)) + 1
                distances = hamming_distances(
                    *(index.heads(np.vstack(side)) for side in zip(*pair_sets))
                )
                radius = math.ceil(distances.max() + distances.std())
                return CodeIndex(
                    centre,
                    projection,
                    num_tables,
                    key_bits,
                    radius,
                    recalls[num_tables - 1],
                )
    return CodeIndex(
        centre, np.zeros((len(centre), _PREFIX_BITS)), tables=1, key_bits=0
    )


def _build_calibration_pairs(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build synthetic pairs at the similarity threshold and sample real pairs by brute force."""
    probes = vectors[np.arange(_NUM_PROBES) % len(vectors)]
    noise = rng.standard_normal(probes.shape)
    noise = l2_normalize(noise - probes * np.sum(noise * probes, axis=1, keepdims=True))
    pair_sets = [(probes, threshold * probes + math.sqrt(1 - threshold**2) * noise)]
    similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))
    if len(similar_pairs):
        left, right = similar_pairs[rng.permutation(len(similar_pairs))[:_NUM_PROBES]].T
        pair_sets.append((vectors[left], vectors[right]))
    return pair_sets
