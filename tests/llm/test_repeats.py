"""Tests for repeat detection against brute force, and the index against naive suffix sorting."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.phrases import split_into_phrases
from tallyhouse.llm.repeats import mark_repeats, remove_repeats
from tallyhouse.llm.run_index import RunIndex
from tests.llm.support import DOCS_SCHEMA, by_id, compute_reference_repeats, prose
from tests.support import to_multiset, read_exported_table, create_df

SHORT_TEXTS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6
)


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 6))
def test_index_matches_naive_suffix_sort_and_keeps_first_occurrences(phrases, length):
    index = RunIndex(phrases)
    suffixes = [
        phrase[start:] for phrase in phrases for start in range(len(phrase) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    sources, lengths = index.matching_statistics()
    for predecessor, position in zip(suffix_array, suffix_array[1:]):
        assert lengths[position] == len(
            commonprefix([suffixes[predecessor], suffixes[position]])
        )
        assert not lengths[position] or sources[position] == predecessor
    windows = [suffix[:length] for suffix in suffixes]
    expected = [
        len(text) == length and text in windows[:offset]
        for offset, text in enumerate(windows)
    ]
    assert index.repeats(length).tolist() == expected


def test_duplicate_phrases_do_not_increase_run_count():
    phrase = prose(0, 30).encode()
    assert len(RunIndex([phrase] * 200).run_heads) == len(RunIndex([phrase]).run_heads)


@settings(deadline=None)
@given(SHORT_TEXTS, st.integers(1, 6))
def test_phrases_cover_each_window_once_and_equal_windows_share_anchor(
    texts, num_candidates
):
    anchors, positions = {}, []
    for batch in split_into_phrases(texts, 6, num_candidates):
        for anchor, row, start, end, periodic in zip(*batch, strict=True):
            windows = [texts[row][offset : offset + 6] for offset in range(start, end)]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert periodic or len(set(windows)) == len(windows)
            positions += [(row, offset) for offset in range(start, end)]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 5)
    ]


def test_repeats_in_generated_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_exported_table(data_dir, "documents")
    }
    expected = {}
    for doc_id, (spans, kept_bytes) in compute_reference_repeats(texts, 100).items():
        size = len(texts[doc_id].encode())
        expected[
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ] = 1
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize(("length", "max_per_anchor"), [(100, 1024), (100, 3), (12, 2)])
def test_matches_brute_force_with_skewed_anchors_and_periodic_or_long_texts(
    spark, length, max_per_anchor
):
    rng = np.random.default_rng(0)
    passage = prose(1, 40)
    long_text = prose(2, 30_000)
    texts = [
        prose(10 + n, 5) + passage[: 60 + n] + prose(900 + n, 5) for n in range(120)
    ]
    texts += ["".join(rng.choice(["a", "b"], 400, p=[0.97, 0.03])) for _ in range(20)]
    texts += [
        None,
        "",
        "x" * 100,
        "y" * 101,
        "ab" * 90_000,
        long_text,
        long_text[9:] + "!",
    ]
    texts += [
        "é" * 49 + "z",
        "é" * 49 + "zz",
        "é" * 49 + "zz",
        passage[:50],
        passage[50:],
    ]
    texts_by_id = dict(
        zip((rng.permutation(len(texts)) - 20).tolist(), texts, strict=True)
    )
    actual = by_id(
        mark_repeats(
            create_df(spark, DOCS_SCHEMA, list(texts_by_id.items())),
            length,
            max_per_anchor,
        )
    )
    for doc_id, (spans, kept_bytes) in compute_reference_repeats(
        texts_by_id, length
    ).items():
        assert [
            tuple(span.values()) for span in actual[doc_id]["removed_spans"]
        ] == spans
        assert actual[doc_id]["kept_bytes"] == kept_bytes


def test_handles_edge_case_rows_and_drops_partial_utf8_characters(spark):
    passage = "0123456789"
    input_rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"<{passage}è>"),
        (3, passage),
    ]
    input_rows += [(None, f"{passage}!"), (4, None), (5, "")]
    expected_rows = [
        input_rows[0],
        input_rows[0],
        (2, "<>"),
        (None, "!"),
        (4, None),
        (5, ""),
    ]
    schema = f"{DOCS_SCHEMA}, kept_text int, rest int, _doc int"
    docs_df = create_df(spark, schema, [(*row, 7, 8, 9) for row in input_rows])
    expected_df = create_df(spark, schema, [(*row, 7, 8, 9) for row in expected_rows])
    result_df = remove_repeats(docs_df, 10)
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, DOCS_SCHEMA, [])).count() == 0
