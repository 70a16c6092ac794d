"""Locality-sensitive hashing of unit vectors with the E8 lattice.

See Jégou et al., "Query-adaptative locality sensitive hashing" (2008), and for the decoder Conway
and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes" (1982).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Inputs are rounded to multiples of 2 ** -20 so that projection is exact in double precision.
# This makes a vector's bucket keys deterministic across batches and machines.
_GRID_SCALE = 2.0**20

SKETCH_BITS = 128
# Tuning targets: the number of unrelated vectors allowed in a typical bucket, and the recall.
EXPECTED_RANDOM_COLLISIONS = 16
TARGET_RECALL = 0.99

_TRIAL_PAIRS = 2000


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Decode the last axis to E8: eight integers, or eight half-integers, with an even sum."""
    integers = _round_to_even_sum(points)
    halves = _round_to_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(-1) <= ((points - halves) ** 2).sum(
        -1
    )
    return np.where(use_integers[..., None], integers, halves)


def nearest_neighbour_step(residuals: np.ndarray) -> np.ndarray:
    """Return the E8 neighbour offset that has the largest dot product with each residual.

    Each of the 240 offsets is 1 or -1 in two coordinates, or 1/2 or -1/2 in all eight with an even
    sum.
    """
    signs = np.where(residuals < 0, -1.0, 1.0)
    ranks = np.abs(residuals).argsort(-1, kind="stable").argsort(-1, kind="stable")
    is_odd = signs.prod(-1, keepdims=True) < 0
    integers = np.where(ranks >= 6, signs, 0.0)
    halves = np.where(is_odd & (ranks == 0), -signs, signs) / 2
    use_integers = (residuals * integers).sum(-1) >= (residuals * halves).sum(-1)
    return np.where(use_integers[..., None], integers, halves)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH where each table projects to ``blocks`` 8-dimensional blocks decoded to E8.

    More ``tables`` or a larger cell ``width`` increase recall. More ``blocks`` reduce random
    collisions, which helps on large datasets but requires more tables for the same recall.
    """

    tables: int = 14
    blocks: int = 3
    width: float = 1.9
    seed: int = 0

    def projection(self, dimension: int) -> np.ndarray:
        """Return a Gaussian projection matrix with random lattice offsets in its last row."""
        rng = np.random.default_rng([self.seed, dimension])
        n_coordinates = self.tables * self.blocks * 8
        directions = rng.standard_normal((dimension, n_coordinates)) / self.width
        return _snap_to_grid(np.vstack([directions, rng.uniform(0, 2, n_coordinates)]))

    def cells(self, vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Return 64-bit bucket keys for each unit vector.

        Each table contributes the vector's own cell and one neighbouring cell per block.
        """
        points = _snap_to_grid(vectors) @ projection[:-1] + projection[-1]
        points = points.reshape(len(vectors), self.tables, self.blocks, 8)
        nearest = nearest_lattice_point(points)

        # Keys are linear in the coordinates, so a neighbour's key is the base key plus a delta.
        rng = np.random.default_rng([self.seed, vectors.shape[1], 1])
        factors = rng.integers(0, 1 << 63, points.shape[1:])
        salts = rng.integers(0, 1 << 63, (self.tables, 1))
        base_keys = ((2 * nearest).astype(np.int64) * factors).sum((-1, -2))[
            ..., None
        ] + salts
        deltas = (
            (2 * nearest_neighbour_step(points - nearest)).astype(np.int64) * factors
        ).sum(-1)
        return np.concatenate([base_keys, base_keys + deltas], axis=-1).reshape(
            len(vectors), -1
        )

    def planes(self, dimension: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, dimension, 2])
        return _snap_to_grid(rng.standard_normal((dimension, SKETCH_BITS)))

    def sketches(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash sketch, one sign bit per hyperplane, as two int64 values."""
        return np.packbits(_snap_to_grid(vectors) @ planes > 0, axis=1).view(np.int64)

    def fitted(
        self, sample: np.ndarray, n_vectors: int, min_cosine: float
    ) -> LatticeHash:
        """Return this hash, with more blocks and tables if ``n_vectors`` would overfill buckets.

        Median collision rates for one and two blocks are measured on the sample of unit vectors.
        Each additional block is assumed to reduce the rate by the same factor as the second.
        """

        def compute_keys(vectors: np.ndarray, blocks: int) -> np.ndarray:
            hasher = replace(self, blocks=blocks)
            keys = hasher.cells(vectors, hasher.projection(vectors.shape[1]))
            return keys.reshape(len(vectors), self.tables, -1)

        def estimate_collision_rate(blocks: int) -> float:
            keys = compute_keys(sample, blocks).reshape(len(sample), -1)
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            return np.median(
                (counts[inverse].reshape(keys.shape) - 1).mean(axis=1)
            ) / len(sample)

        rate1 = estimate_collision_rate(1)
        rate2 = estimate_collision_rate(2)
        # If a second block does not even halve the rate, the collisions are between similar
        # vectors, which must stay in the same bucket.
        if n_vectors * rate2 <= EXPECTED_RANDOM_COLLISIONS or 2 * rate2 > rate1:
            return self
        blocks = 2 + math.ceil(
            math.log(n_vectors * rate2 / EXPECTED_RANDOM_COLLISIONS, rate1 / rate2)
        )
        if blocks <= self.blocks:
            return self

        rng = np.random.default_rng(self.seed)
        bases = np.linalg.qr(
            rng.standard_normal((_TRIAL_PAIRS, max(sample.shape[1], 2), 2))
        ).Q
        rotated = bases @ [min_cosine, math.sqrt(1 - min_cosine**2)]
        left = compute_keys(bases[..., 0], blocks)
        right = compute_keys(rotated, blocks)
        hits = (left[..., None] == right[..., None, :]).any(axis=(-1, -2))
        tables = math.log(1 - TARGET_RECALL) / math.log1p(
            -(hits.sum() + 1) / (hits.size + 2)
        )
        return replace(self, blocks=blocks, tables=math.ceil(tables))


def max_hamming_distance(min_cosine: float) -> int:
    """Return the sketch Hamming distance that about 2 in 10,000 pairs at ``min_cosine`` exceed."""
    p_flip = math.acos(min_cosine) / math.pi
    return int(
        SKETCH_BITS * p_flip + 4 * math.sqrt(SKETCH_BITS * p_flip * (1 - p_flip))
    )


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _GRID_SCALE) / _GRID_SCALE


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round, and if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1)[..., None]
    is_odd = rounded.sum(-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.where(errors < 0, -1.0, 1.0)
