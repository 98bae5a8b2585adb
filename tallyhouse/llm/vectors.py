"""Validation, sampling and NumPy conversion of embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.operators.ranking import keep_first


def deduplicate_embeddings(embeddings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per `vec_id` (as `id`), with `embedding` (as `vector`) and any extra columns.

    Rows with a null id are dropped. For duplicate ids, the valid vector that sorts last is preferred.
    """
    base_columns = [
        col("vec_id").cast("long").alias("id"),
        col("embedding").alias("vector"),
    ]
    df = embeddings.select(*base_columns, *extra_columns).filter(isnotnull("id"))
    return keep_first(
        df, ["id"], [is_valid_vector().desc(), *map(desc, df.columns[1:])]
    )


def is_valid_vector() -> Column:
    """Return whether all values in `vector` are finite and at least one is non-zero."""
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists("vector", lambda value: value != 0)).eqNullSafe(True)


def count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `vector` length."""
    count, dimension = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return count, dimension or 0


def to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to `dimension`."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def directions(rows: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, subject to rounding."""
    return (
        (rows**2).sum(axis=1)[:, None]
        - 2 * rows @ other_rows.T
        + (other_rows**2).sum(axis=1)
    )


def sample_vectors(
    rows: DataFrame, row_count: int, dimension: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `max_rows` of `row_count` rows by id hash and return their ids and vectors."""
    id_hash = xxhash64(lit("sample"), "id")
    # Filter first so that each task does not send `max_rows` rows of its own.
    candidates = rows.filter(pmod(id_hash, lit(max(row_count, 1))) < 2 * max_rows + 20)
    sample = (
        candidates.orderBy(id_hash).limit(max_rows).select("id", "vector").toArrow()
    )
    return sample["id"].to_numpy(), to_matrix(
        sample["vector"].combine_chunks(), dimension
    )
