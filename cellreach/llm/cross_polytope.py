"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each vector is randomly rotated by three rounds of sign flips and fast Hadamard transforms, then hashed to the nearest
signed axis (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). A table's bucket id combines
several such hashes. Each vector also probes the buckets of its next-nearest axes.
"""

import math
from dataclasses import dataclass

import numpy as np

# Hashing a fixed number of rotated coordinates makes the collision probability independent of the dimension.
AXES = 64
_BUCKETS_PER_VECTOR = 100
_TRIAL_PAIRS = 4_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The Hadamard matrix of order 8, which applies three levels of the transform in one pass over the data.
_BUTTERFLY = np.float32(-1) ** np.bitwise_count(np.arange(8)[:, None] & np.arange(8))


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    result, num_blocks = columns, 1
    while (radix := min(len(_BUTTERFLY), len(columns) // num_blocks)) > 1:
        result = _BUTTERFLY[:radix, :radix] @ result.reshape(num_blocks, radix, -1)
        num_blocks *= radix
    return result.reshape(columns.shape)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow."""
    scaled = vectors / np.abs(vectors, dtype=np.float64).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _nearest_axes(rotated: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` axes for each vector and hash, in descending order of coordinate magnitude."""
    magnitudes, axes = np.abs(rotated), []
    for _ in range(k):
        axes.append(magnitudes.argmax(axis=2, keepdims=True))
        np.put_along_axis(magnitudes, axes[-1], -1, axis=2)
    return np.concatenate(axes, axis=2)


def _get_probe_buckets(rotated: np.ndarray, num_probes: int) -> np.ndarray:
    """Return each vector's primary bucket, then its next-nearest ones, given ``(vector, hash, axis)`` coordinates."""
    axes = _nearest_axes(rotated, min(num_probes, AXES))
    nearest = np.take_along_axis(rotated, axes, axis=2)
    vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
    axis_costs = (np.abs(nearest[:, :, :1]) - np.abs(nearest)) ** 2
    buckets = np.zeros((len(rotated), 1), np.uint64)
    costs = np.zeros((len(rotated), 1))
    for hash_index in range(rotated.shape[1]):
        buckets = (
            (buckets[:, :, None] + vertices[:, None, hash_index]) * _HASH_MULTIPLIER
        ).reshape(len(rotated), -1)
        costs = (costs[:, :, None] + axis_costs[:, None, hash_index]).reshape(
            len(rotated), -1
        )
        best = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
        buckets = np.take_along_axis(buckets, best, axis=1)
        costs = np.take_along_axis(costs, best, axis=1)
    return buckets


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family of ``tables`` tables, each combining ``hashes`` hashes and assigning a vector ``probes`` buckets."""

    tables: int
    hashes: int
    probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, num_probes: int = 3
    ) -> "CrossPolytopeHash":
        """Choose enough hashes to separate unrelated vectors, and enough tables to reach ``recall`` at the threshold.

        The per-table collision probability is estimated from random pairs whose cosine similarity is the threshold.
        """
        num_hashes = math.ceil(
            math.log(max(num_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * AXES)
        )
        first, noise = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, num_hashes, AXES)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * noise
        collided = (
            _get_probe_buckets(first, num_probes)[:, :, None]
            == _get_probe_buckets(second, num_probes)[:, None, :]
        ).any(axis=(1, 2))
        miss_rate = (np.count_nonzero(~collided) + 1) / (_TRIAL_PAIRS + 2)
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_rate)),
            num_hashes,
            num_probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` bucket ids per vector. Vectors of different dimensions get different buckets."""
        num_vectors, dim = vectors.shape
        padded_dim = max(AXES, 1 << (dim - 1).bit_length())
        rng = np.random.default_rng([self.seed, dim])
        table_salts = rng.integers(2**64, size=self.tables, dtype=np.uint64)
        padded = np.zeros((padded_dim, 1, num_vectors), np.float32)
        padded[:dim, 0] = normalize_rows(vectors).T
        table_buckets = []
        for salt in table_salts:
            rotated = padded
            for signs in rng.choice(
                np.float32([-1, 1]), (3, padded_dim, self.hashes, 1)
            ):
                rotated = hadamard(rotated * signs)
            table_buckets.append(
                _get_probe_buckets(np.ascontiguousarray(rotated[:AXES].T), self.probes)
                ^ salt
            )
        return np.hstack(table_buckets).view(np.int64)
