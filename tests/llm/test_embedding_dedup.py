"""Test embedding deduplication against a brute-force all-pairs comparison."""

from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cell_cores import (
    count_core_links,
    mark_cores,
    plan_non_core_comparisons,
)
from tallyhouse.llm.embedding_dedup import group_duplicate_embeddings
from tallyhouse.llm.multi_index import MultiIndex, multi_sequence
from tallyhouse.llm.vectors import directions
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    by_id,
    find_connected_components,
)
from tests.support import to_multiset, read_exported_table, create_df


def test_multi_sequence_yields_cells_within_bound_nearest_first():
    first, second = np.sort(np.random.default_rng(0).random((2, 9))).tolist()
    cells = sorted(
        product(range(9), repeat=2), key=lambda cell: first[cell[0]] + second[cell[1]]
    )
    expected = [
        (row, column) for row, column in cells if first[row] + second[column] <= 1
    ]
    assert list(multi_sequence(first, second, 1)) == expected


@pytest.mark.parametrize("target", [0.8, 0.99])
def test_probes_reach_target_recall_at_threshold_with_few_cells(target):
    sample, vectors, tangents = map(
        directions, np.random.default_rng(0).normal(size=(3, 3000, 32))
    )
    tangents = directions(
        tangents - vectors * (tangents * vectors).sum(axis=1, keepdims=True)
    )
    neighbours = 0.98 * vectors + (1 - 0.98**2) ** 0.5 * tangents
    index = MultiIndex.fit(sample, 30, 0.98, target)
    probes = list(index.visits(vectors))
    hits = [
        other[0] in cells
        for cells, other in zip(probes, index.visits(neighbours), strict=True)
    ]
    assert np.mean(hits) == pytest.approx(target, abs=0.05)
    assert np.mean([len(cells) for cells in probes]) < 0.03 * 30**2


def test_synthetic_clusters_match_all_pairs_comparison(spark):
    rng = np.random.default_rng(3)
    centres = directions(rng.normal(size=(600, 24)))
    cluster_ids = np.r_[np.zeros(800, int), rng.integers(600, size=1600)]
    noise = rng.choice([0, 0.02, 0.03], (2400, 1)) * rng.normal(size=(2400, 24))
    vectors = centres[cluster_ids] + noise
    labels = rng.integers(2, size=2400)
    unit_vectors = directions(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)

    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(2400), vectors.tolist(), labels.tolist())),
    )
    actual = by_id(
        group_duplicate_embeddings(df, within="label", cell_rows=8, tile_side=60),
        "vec_id",
    )
    link_counts = np.array([actual[n]["n_links"] for n in range(2400)])
    true_counts = adjacency.sum(axis=1) - 1
    assert (
        link_counts <= true_counts
    ).all() and link_counts.sum() >= 0.99 * true_counts.sum()
    assert np.mean(link_counts == true_counts) >= 0.98
    expected = find_connected_components(list(range(2400)), adjacency)
    assert all(
        expected[row["component_id"]] == expected[n] for n, row in actual.items()
    )
    assert (
        np.mean([row["component_id"] == expected[n] for n, row in actual.items()])
        >= 0.99
    )


def test_dense_cluster_with_core_and_non_core_vectors_has_exact_links(spark):
    rng = np.random.default_rng(4)
    noise = rng.choice([1e-7, 0.1, 0.2], (1500, 1)) * rng.normal(size=(1500, 3))
    vectors = (1 + noise) * rng.choice([1, 2, 3, 7, 1e-200, 1e200], (1500, 1))
    vectors[:100] = vectors[100:200]
    adjacency = directions(vectors) @ directions(vectors).T >= 0.98

    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    actual = by_id(
        group_duplicate_embeddings(df, cell_rows=1500, tile_side=100), "vec_id"
    )
    assert [actual[n]["n_links"] for n in range(1500)] == (
        adjacency.sum(axis=1) - 1
    ).tolist()
    components = {n: row["component_id"] for n, row in actual.items()}
    assert components == find_connected_components(list(range(1500)), adjacency)


def test_core_links_are_counted_without_pairwise_comparison(spark):
    dense_rows = [(n, [1.0, 1e-6 * n], 1, 0, n < 300) for n in range(500)]
    schema = "id long, vector array<double>, copies long, cell long, at_home boolean"
    entries = create_df(spark, schema, [*dense_rows, (500, [1.0, 1.0], 1, 0, True)])
    marked = mark_cores(entries, ["cell"], dimension=2, min_cosine=0.98, crowd=100)
    assert to_multiset(count_core_links(marked, ["cell"]).drop("id")) == {
        (0, 499): 300,
        (0, 300): 200,
    }
    assert to_multiset(
        plan_non_core_comparisons(marked).select("part", "seeks", "resides")
    ) == {
        ("rim", True, False): 500,
        ("rim", True, True): 1,
        ("core", True, False): 1,
        ("core", False, True): 300,
    }


def test_edge_case_rows_stay_unlinked_and_links_group_transitively(spark):
    rotated = [[np.cos(angle), np.sin(angle)] for angle in (0, 0.19, 0.38)]
    rows = [
        (1, rotated[0], 0),
        (1, rotated[0], 0),
        (2, rotated[1], 0),
        (3, rotated[2], 0),
    ]
    rows += [
        (4, [1e300], 0),
        (5, rotated[0], 1),
        (6, rotated[0], None),
        (7, rotated[0], None),
    ]
    rows += [
        (None, rotated[0], 0),
        *[(n, vec, 0) for n, vec in enumerate(INVALID_VECTORS * 2, 8)],
    ]
    embeddings = create_df(
        spark, f"{EMBEDDINGS_SCHEMA}, kept int", [(*row, 0) for row in rows]
    )
    connected_rows = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (3, 1, 1, False),
        (4, 2, 1, False),
    ]
    expected = dict.fromkeys(
        connected_rows + [(n, 0, n, True) for n in range(5, 20)], 1
    )
    assert (
        to_multiset(group_duplicate_embeddings(embeddings, within="label")) == expected
    )
    assert (
        group_duplicate_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
    )


def test_unrelated_generated_vectors_are_all_kept(spark, generated_export):
    ids = [row["vec_id"] for row in read_exported_table(generated_export, "embeddings")]
    actual = queries.embedding_duplicates(spark, generated_export)
    assert to_multiset(actual) == {(n, 0, n, True): 1 for n in ids}
