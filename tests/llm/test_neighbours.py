"""Tests for approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cross_polytope import (
    CrossPolytopeHash,
    GroundTruth,
    hadamard_transform,
    tune_hash,
)
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tests.llm.support import EMBEDDINGS_SCHEMA, INVALID_VECTORS, group_rows
from tests.support import to_multiset, read_exported_table, create_df, collect_records


def table(spark, vectors: np.ndarray):
    return create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that each query has ten ranked rows with exact distances."""
    rows_by_query = group_rows(collect_records(neighbours_df), "query_id", "rank")
    hits = 0
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row["score"] for row in rows] == pytest.approx(
            distances[ids], rel=1e-12
        )
        assert ids == sorted(set(ids), key=lambda vec_id: (distances[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(rows_by_query))


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron([[1, 1], [1, -1]], matrix)
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / 4)


def test_probes_start_at_primary_bucket_and_visit_every_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    hash_family = CrossPolytopeHash(vectors, tables=2, bits=10)
    all_probes = hash_family.probes(vectors, 1, 1024)
    assert (np.sort(all_probes) == np.arange(1024)).all()
    for count in (1, 20):
        assert (hash_family.probes(vectors, 1, count) == all_probes[:, :count]).all()


def test_tuning_reduces_bucket_count_to_fit_probe_budget_and_preserves_recall():
    query_vectors, noise = np.random.default_rng(0).normal(size=(2, 400, 16))
    ground_truth = GroundTruth(
        query_vectors, np.arange(400), query_vectors + 0.7 * noise
    )
    bucket_counts = []
    for budget in (4096, 20, 0):
        hash_family, num_probes = tune_hash(
            query_vectors, ground_truth, 2, range(4, 13), 0.95, budget
        )
        collisions = [
            (
                hash_family.probes(query_vectors, n, num_probes)
                == hash_family.probes(ground_truth.neighbours, n, 1)
            ).any(axis=1)
            for n in range(2)
        ]
        assert np.any(collisions, axis=0).mean() >= 0.95
        assert num_probes <= budget or hash_family.buckets == 2**4
        bucket_counts.append(hash_family.buckets)
    assert 2**12 == bucket_counts[0] > bucket_counts[1] > bucket_counts[2] == 2**4


def test_meets_target_recall_on_generated_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [row["embedding"] for row in read_exported_table(data_dir, "embeddings")]
    )
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(neighbours_df, vectors, range(0, len(vectors), 100)) >= 0.9


@pytest.mark.parametrize("most", [64, 4096])
def test_recall_holds_beyond_tuning_sample_with_varying_norms_and_skewed_buckets(
    spark, most
):
    rng = np.random.default_rng(1)
    vectors = 50 + rng.normal(size=(4000, 12)) * rng.lognormal(size=(4000, 1))
    vectors[:700] = vectors[0]
    vectors[700:1400] = vectors[700] + rng.normal(0, 1e-7, (700, 12))
    embeddings_df = table(spark, vectors)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, sample_rows=64, tile_side=50, max_bucket_rows=most
    )
    assert compute_recall(neighbours_df, vectors, range(0, 4000, 10)) >= 0.9


def test_queries_with_too_few_candidates_probe_more_buckets(spark):
    vectors = np.random.default_rng(2).normal(size=(64, 8))
    embeddings_df = table(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df, target_recall=0.01, tables=1, bucket_rows=8
    )
    assert compute_recall(neighbours_df, vectors, range(64)) > 0.3


def test_batching_does_not_change_results(spark):
    embeddings_df = table(spark, np.random.default_rng(3).normal(size=(600, 8)))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    unbatched_df, batched_df = (
        find_nearest_neighbours(embeddings_df, queries_df, tile_side=20, waves=n)
        for n in (1, 3)
    )
    assert to_multiset(unbatched_df) == to_multiset(batched_df)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, None),
    ]
    rows += [(1, [4.0]), (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    embeddings_df = create_df(
        spark, f"{EMBEDDINGS_SCHEMA}, id int", [(*row, None, 0) for row in rows]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert find_nearest_neighbours(embeddings_df, embeddings_df).count() == 0
