"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into keys for multi-index Hamming search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_COMPONENTS = 256
MAX_TABLES = 64
KEY_BITS = (10, 40)
SKETCH_BITS = 128

# A rotation has converged once the relative improvement in the objective falls below this tolerance.
FIT_TOLERANCE = 1e-3
CALIBRATION_PAIRS = 4_000


class Quantiser(NamedTuple):
    """Maps unit vectors to binary codes, split into ``tables`` consecutive hash keys of ``key_bits`` bits each.

    The first 128 bits also serve as the vector's sketch. Vectors that share a key are a candidate pair if the Hamming
    distance between their sketches is at most ``sketch_radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    sketch_radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bits."""
        return (vectors - self.mean) @ self.projection > 0

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket ID for each code and hash table, encoding both the table index and the key."""
        bands = codes[:, : self.tables * self.key_bits].reshape(
            len(codes), self.tables, self.key_bits
        )
        return (bands @ (1 << np.arange(self.key_bits))) * MAX_TABLES + np.arange(
            self.tables
        )

    @staticmethod
    def sketches(codes: np.ndarray) -> np.ndarray:
        """Return each code's sketch, packed into 64-bit integers."""
        return np.packbits(codes[:, :SKETCH_BITS], axis=1).view(np.int64)


def fit_quantiser(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    target_recall: float,
    seed: int = 0,
) -> Quantiser:
    """Fit a quantiser on a ``sample`` of unit vectors, sizing its hash tables for ``num_vectors`` vectors.

    Each rotation yields one bit per principal component, so several are learned from different initialisations. Key
    length starts at about ``log2(num_vectors)``. The table count is the smallest that achieves ``target_recall`` on
    calibration pairs with cosine similarity exactly ``threshold``; keys are shortened if it would exceed ``MAX_TABLES``.
    Calibration uses a held-out quarter of the sample, because the rotations are biased towards their training vectors.
    """
    rng = np.random.default_rng(seed)
    shuffled = rng.permutation(sample)
    holdout = shuffled[: max(len(sample) // 4, 1)]
    sample = shuffled[len(sample) // 4 :]
    mean = sample.mean(axis=0)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_COMPONENTS:]
    max_key_bits = int(np.clip(num_vectors.bit_length(), *KEY_BITS))
    rotations = range(-(-max_key_bits * MAX_TABLES // components.shape[1]))
    projection = np.hstack(
        [components @ learn_rotation(centred @ components, rng) for _ in rotations]
    )

    anchors, neighbours = _generate_calibration_pairs(holdout, threshold, rng)
    differing_bits = ((anchors - mean) @ projection > 0) != (
        (neighbours - mean) @ projection > 0
    )
    sketch_distances = differing_bits[:, :SKETCH_BITS].sum(axis=1)
    for key_bits in range(max_key_bits, 0, -1):
        same_key = (
            ~differing_bits[:, : key_bits * MAX_TABLES]
            .reshape(-1, MAX_TABLES, key_bits)
            .any(axis=2)
        )
        cumulative_recall = np.logical_or.accumulate(same_key, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= target_recall:
            num_tables = int(np.argmax(cumulative_recall >= target_recall)) + 1
            truncated_projection = projection[
                :, : max(num_tables * key_bits, SKETCH_BITS)
            ]
            return Quantiser(
                mean,
                truncated_projection.copy(),
                key_bits,
                num_tables,
                int(sketch_distances.max()),
            )
    return Quantiser(mean, projection[:, :SKETCH_BITS].copy(), 0, 1, SKETCH_BITS)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of the centred ``points``.

    Alternates between assigning points to their nearest hypercube vertex and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    objective = 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        if singular_values.sum() <= objective * (1 + FIT_TOLERANCE):
            return rotation
        rotation = u @ vt
        objective = singular_values.sum()


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to similarity ``cosine``, mostly along directions of data variance."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    directions = (
        normalize_rows(targets - anchors)
        + normalize_rows(rng.normal(size=anchors.shape)) / 4
    )
    orthogonal = normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
