"""Sparse hashed text features and their dot products with weight tables."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Features(NamedTuple):
    """Text `rows[i]` has the features `buckets[bounds[i]:bounds[i + 1]]`, including duplicates."""

    buckets: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


class SparseVector(NamedTuple):
    """The distinct features of one text and their counts."""

    buckets: np.ndarray
    counts: np.ndarray


def sparse_dot_products(
    features: Iterable[Features], tables: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dot product with each row of `tables`, and its total feature count."""
    products = np.zeros((text_count, len(tables)))
    sizes = np.zeros(text_count)
    for buckets, bounds, rows in features:
        counts = np.diff(bounds)
        np.add.at(sizes, rows, counts)
        starts = bounds[:-1][counts > 0]
        rows = rows[counts > 0]
        for product, table in zip(products.T, tables, strict=True):
            np.add.at(product, rows, np.add.reduceat(table.take(buckets), starts))
    return products, sizes


def to_sparse_vectors(
    features: Iterable[Features], text_count: int
) -> list[SparseVector]:
    """Build a sparse count vector for each text, bounded in length by the hash table size."""
    vectors = [
        SparseVector(np.zeros(0, np.int32), np.zeros(0, np.float32))
    ] * text_count
    for buckets, bounds, rows in features:
        for row, chunk in zip(
            rows, np.split(buckets.astype(np.int32), bounds[1:-1]), strict=True
        ):
            unique, counts = np.unique(chunk, return_counts=True)
            if len((existing := vectors[row]).buckets):
                unique, inverse = np.unique(
                    np.append(existing.buckets, unique), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(existing.counts, counts))
            vectors[row] = SparseVector(unique, counts.astype(np.float32))
    return vectors
