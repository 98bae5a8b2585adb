"""Multiprobe cross-polytope LSH (Andoni et al., NeurIPS 2015).

Each hash applies three pseudo-random rotations (sign flips, then a Hadamard transform) to a unit
vector and returns the nearest signed axis. A bucket id combines several such hashes.
"""

from typing import NamedTuple

import numpy as np

_NUM_ROTATIONS = 3


class GroundTruth(NamedTuple):
    """Pairs for measuring recall: `neighbours[i]` is a true neighbour of `queries[rows[i]]`."""

    queries: np.ndarray
    rows: np.ndarray
    neighbours: np.ndarray


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform to columns whose size is a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        pairs = columns.reshape(size // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(size, -1) * size**-0.5


class CrossPolytopeHash:
    """LSH family of `tables` independent tables with 2^`bits` buckets each, fitted to `sample`."""

    def __init__(self, sample: np.ndarray, tables: int, bits: int, seed: int = 0):
        self.tables, self.buckets = tables, 2**bits
        self._centre = np.median(sample, axis=0)
        self._radius = np.median(np.linalg.norm(sample - self._centre, axis=1)) or 1.0
        self._size = 2 ** sample.shape[1].bit_length()
        # The last hash uses fewer axes to give exactly the requested number of buckets.
        full_hashes, extra_bits = divmod(bits, self._size.bit_length())
        self._axes = [self._size] * full_hashes + [2**extra_bits // 2] * bool(
            extra_bits
        )
        shape = (tables, len(self._axes), _NUM_ROTATIONS, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map the vectors to unit-length columns by inverse stereographic projection.

        Unlike L2 normalization, this separates vectors that differ only in magnitude, so
        Euclidean neighbours are also angular neighbours.
        """
        offsets = (vectors - self._centre) / self._radius
        scale = 2 / (1 + (offsets**2).sum(axis=1))
        columns = np.zeros((self._size, len(vectors)), np.float32)
        columns[: len(self._centre)], columns[-1] = offsets.T * scale, 1 - scale
        return columns

    def probes(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return each vector's own bucket, followed by those most likely to hold its neighbours."""
        projected = self._on_sphere(vectors)
        buckets, costs = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for axes, rotations in zip(self._axes, self._signs[table], strict=True):
            rotated = projected
            for signs in rotations:
                rotated = hadamard_transform(rotated * signs)
            vertices, vertex_costs = _select_lowest_costs(
                np.hstack([-rotated[:axes].T, rotated[:axes].T]), num_probes
            )
            # Prune pairs: the i-th best prefix and j-th best vertex rank behind i * j - 1 others.
            ranks = [
                np.arange(1, options.shape[1] + 1) for options in (costs, vertex_costs)
            ]
            prefix_idx, vertex_idx = np.nonzero(np.outer(*ranks) <= num_probes)
            best, costs = _select_lowest_costs(
                costs[:, prefix_idx] + vertex_costs[:, vertex_idx], num_probes
            )
            combined = buckets[:, prefix_idx] * (2 * axes) + vertices[:, vertex_idx]
            buckets = np.take_along_axis(combined, best, axis=1)
        return buckets

    def probes_for_recall(
        self, truth: GroundTruth, target_recall: float, max_probes: int
    ) -> int | None:
        """Return the fewest probes per table to reach the recall, or None if over `max_probes`."""
        if not len(truth.rows):
            return 1
        home_buckets = [
            self.probes(truth.neighbours, table, 1) for table in range(self.tables)
        ]
        limit = 0
        while limit < max_probes:
            limit = min(max(4 * limit, 4), max_probes)
            pair_probes = np.full(len(truth.rows), np.inf)
            for table, buckets in enumerate(home_buckets):
                probed = self.probes(truth.queries, table, limit)
                pair_idx, probe_idx = np.nonzero(probed[truth.rows] == buckets)
                np.minimum.at(pair_probes, pair_idx, probe_idx + 1)
            if (
                num_probes := np.quantile(pair_probes, target_recall, method="higher")
            ) <= limit:
                return int(num_probes)
        return None


def tune_hash(
    sample: np.ndarray,
    truth: GroundTruth,
    tables: int,
    bits: range,
    target_recall: float,
    max_probes: int,
) -> tuple[CrossPolytopeHash, int]:
    """Find the hash with the most `bits` that reaches `target_recall` within `max_probes`.

    Returns the hash and its probe count. If none qualifies, falls back to the fewest bits with as
    many probes as needed.
    """
    for num_bits in reversed(bits[1:]):
        family = CrossPolytopeHash(sample, tables, num_bits)
        if num_probes := family.probes_for_recall(truth, target_recall, max_probes):
            return family, num_probes
    family = CrossPolytopeHash(sample, tables, bits[0])
    return family, family.probes_for_recall(truth, target_recall, family.buckets)


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = costs.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)
