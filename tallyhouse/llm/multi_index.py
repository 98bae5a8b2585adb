"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords. A small sample thus
gives a very fine grid, whose cells can be listed in order of distance without scoring them all.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from math import sqrt

import numpy as np

from tallyhouse.llm.vectors import directions, squared_distances

_LLOYD_ITERATIONS = 8
_BATCH_ROWS = 512
_TUNING_PAIRS = 16_384


def multi_sequence(
    first: Sequence[float], second: Sequence[float], max_sum: float
) -> Iterator:
    """Yield index pairs from two ascending lists in order of their values' sum, up to `max_sum`."""
    frontier = [(first[0] + second[0], 0, 0)]
    while frontier and frontier[0][0] <= max_sum:
        _, row, column = heappop(frontier)
        yield row, column
        if column + 1 < len(second):
            heappush(frontier, (first[row] + second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(first):
            heappush(frontier, (first[row + 1] + second[0], row + 1, 0))


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))


def _fit_codebook(
    vectors: np.ndarray, size: int, min_distance: float, rng: np.random.Generator
):
    """Fit a codebook with k-means.

    Centroids within `min_distance` of an earlier one are dropped, since they would only split
    duplicates across cells.
    """
    centroids = rng.permutation(vectors)[:size]
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.zeros_like(centroids)
        counts = np.zeros((len(centroids), 1))
        for batch in _split_into_batches(vectors):
            nearest = squared_distances(batch, centroids).argmin(axis=1)
            np.add.at(sums, nearest, batch)
            np.add.at(counts, nearest, 1)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    sq_dists = [
        ((centroids[:i] - centroid) ** 2).sum(axis=1)
        for i, centroid in enumerate(centroids)
    ]
    return centroids[[not (sq_dist <= min_distance**2).any() for sq_dist in sq_dists]]


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and `slack`: the squared distance to probe beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, ...]
    slack: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        min_cosine: float,
        target_recall: float,
    ) -> "MultiIndex":
        """Fit the codebooks, then tune the slack to reach `target_recall` on worst-case pairs.

        Each pair is a held-out vector and a copy rotated by exactly the maximum allowed angle, so
        the sample does not need to contain any duplicates.
        """
        rng = np.random.default_rng(0)
        min_distance = min(sqrt(1 - min_cosine), 0.25)
        holdout_size = len(sample) // 4
        halves = np.array_split(sample[holdout_size:], 2, axis=1)
        index = cls(
            tuple(
                _fit_codebook(half, codebook_size, min_distance, rng) for half in halves
            )
        )
        slacks = []
        for _ in range(_TUNING_PAIRS // _BATCH_ROWS):
            vectors, sample_a, sample_b = rng.choice(
                sample[: holdout_size + 1], (3, _BATCH_ROWS)
            )
            orthogonal = sample_a - sample_b + rng.normal(0, 1e-6, vectors.shape)
            orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
            rotated = min_cosine * vectors + sqrt(1 - min_cosine**2) * directions(
                orthogonal
            )
            pairs = zip(index._detours(vectors), index._detours(rotated), strict=True)
            slacks.append(
                sum(
                    orig[np.arange(len(orig)), rot.argmin(axis=1)]
                    for orig, rot in pairs
                )
            )
        return replace(
            index, slack=float(np.quantile(slacks, target_recall, method="higher"))
        )

    def _detours(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each half, yield the squared distance to each codeword minus that to the nearest."""
        for half, codebook in zip(
            np.array_split(vectors, 2, axis=1), self.codebooks, strict=True
        ):
            distances = squared_distances(half, codebook)
            yield distances - distances.min(axis=1, keepdims=True)

    def _within_slack(
        self, excess_dists: np.ndarray
    ) -> tuple[tuple[float, ...], tuple[int, ...]]:
        (codes,) = (excess_dists <= self.slack).nonzero()
        return tuple(
            zip(*sorted(zip(excess_dists[codes].tolist(), codes.tolist(), strict=True)))
        )

    def visits(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cell ids to probe for each vector, nearest first."""
        width = len(self.codebooks[1])
        for batch in _split_into_batches(vectors):
            for halves in zip(*self._detours(batch), strict=True):
                (first, rows), (second, columns) = map(self._within_slack, halves)
                index_pairs = multi_sequence(first, second, self.slack)
                yield [
                    rows[row] * width + columns[column] for row, column in index_pairs
                ]
