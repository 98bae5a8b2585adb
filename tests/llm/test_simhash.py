"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    embed,
    fingerprint,
    build_grid_masks,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    by_id,
    compute_reference_simhash,
    compute_reference_clusters,
    prose,
)
from tests.support import to_multiset, create_df


@given(st.text("aB É\t\n\x0b\x1c\xa0\x00", max_size=40), st.integers(1, 5))
def test_fingerprint_matches_reference(text, shingle_size):
    assert fingerprint(
        text.encode(), shingle_size
    ) % 2**64 == compute_reference_simhash(text, shingle_size)


def test_fingerprint_uses_all_shingles_of_long_text():
    text = prose(0, 20_000) + " again" * 70_000
    assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("segment_bits", [2, 4, 16])
@pytest.mark.parametrize(
    ("points", "distance"), [(1, 0), (100, 4), (10**6, 4), (10**11, 3)]
)
def test_pairs_within_max_distance_share_grid_cell(segment_bits, points, distance):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(-(2**63), 2**63, 20_000)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (distance, len(fingerprints)))
    )
    diff_bits = embed(fingerprints, segment_bits) ^ embed(
        fingerprints ^ flip_masks, segment_bits
    )

    def count_set_bits_per_segment(values: np.ndarray) -> np.ndarray:
        return (
            (values[:, None] >> np.arange(64) & 1)
            .reshape(len(values), -1, segment_bits)
            .sum(2)
        )

    manhattan = np.abs(
        count_set_bits_per_segment(fingerprints)
        - count_set_bits_per_segment(fingerprints ^ flip_masks)
    ).sum(axis=1)
    assert (
        np.bitwise_count(diff_bits) == manhattan
    ).all() and manhattan.max() <= distance
    grid_masks = np.array(build_grid_masks(points, distance, segment_bits))
    assert (diff_bits.view(np.int64)[:, None] & grid_masks == 0).any(axis=1).all()


def test_groups_in_generated_documents_match_all_pairs_reference(
    spark, generated_export, documents
):
    actual = by_id(queries.simhash_groups(spark, generated_export))
    texts = {doc["doc_id"]: doc["text"] for doc in documents}
    assert {
        key: row["component_id"] for key, row in actual.items()
    } == compute_reference_clusters(texts)
    assert actual[7]["fingerprint"] == f"{compute_reference_simhash(texts[7]):016x}"


def test_tiling_skewed_cells_preserves_connected_components(spark):
    texts = {
        n: f"{prose(n % 2, 150)} {prose(100 + n, 1 + n % 9)}" for n in range(-50, 550)
    }
    actual = by_id(
        find_near_duplicate_groups(
            create_df(spark, DOCS_SCHEMA, list(texts.items())), tile_side=16
        )
    )
    expected = compute_reference_clusters(texts)
    assert {key: row["component_id"] for key, row in actual.items()} == expected
    assert 2 < len(set(expected.values())) < 200


def test_batched_grid_joins_preserve_connected_components(spark):
    texts = {n: f"{prose(n % 40, 60)} {prose(100 + n, 1 + n % 9)}" for n in range(400)}
    assert len(build_grid_masks(len(texts), 7, 2)) == 36
    actual = by_id(
        find_near_duplicate_groups(
            create_df(spark, DOCS_SCHEMA, list(texts.items())), max_distance=7
        )
    )
    assert {
        key: row["component_id"] for key, row in actual.items()
    } == compute_reference_clusters(texts, 7)


def test_groups_and_deduplicates_edge_case_rows(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (5, text_b),
        (6, text_b),
    ]
    rows += [(6, text_c), (7, text_c.replace("a", "A"))]
    schema = f"{DOCS_SCHEMA}, fingerprint string, rows int, _id int"
    docs_df = create_df(spark, schema, [(*row, "mine", 0, 0) for row in rows])
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    expected_once = dict.fromkeys(
        [(1, 1), (2, 1), (3, 1), (None, None), (5, 5), (7, 5)], 1
    )
    assert to_multiset(groups_df) == expected_once | {(4, 4): 2, (6, 5): 2}
    deduplicated_rows = [(1, None), (4, text_a), (None, text_a), (5, text_b)]
    assert to_multiset(drop_near_duplicates(docs_df)) == {
        (*row, "mine", 0, 0): 1 for row in deduplicated_rows
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOCS_SCHEMA, [])).count() == 0
