"""Tests for the quality classifier: held-out accuracy, features and edge cases."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.features import to_sparse_vectors, sparse_dot_products
from tallyhouse.llm.quality import fit_quality_model, score_quality, extract_word_ngrams
from tallyhouse.llm.training import sample_labelled_docs
from tests.llm.support import DOCS_SCHEMA, by_id, prose
from tests.support import read_exported_table, create_df, collect_records

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam_text(seed: int, num_words: int = 40) -> str:
    """Generate synthetic, deliberately low-quality text."""
    return prose(seed, num_words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, prose(n, 40) if n % 2 else generate_spam_text(n)) for n in range(40)]
    edge_cases = [(1, prose(1, 40)), (None, "no id"), (50, None), (51, prose(51, 40))]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (None, 0),
        (50, 1),
        (51, None),
        (51, 7),
    ]
    return fit_quality_model(
        create_df(spark, DOCS_SCHEMA, docs + edge_cases),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_held_out_accuracy_meets_threshold(spark, generated_export, documents):
    scores = by_id(queries.quality_scores(spark, generated_export))
    assert len(scores) == len(documents)
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    is_correct = [
        scores[label["doc_id"]]["predicted"] == label["quality"]
        for label in read_exported_table(generated_export, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_scores_edge_case_rows_and_overwrites_conflicting_columns(spark, model):
    texts = [None, "", " \n", prose(90, 30), prose(90, 30), generate_spam_text(91)]
    rows = [(None if n == 2 else n, text, "old", n) for n, text in enumerate(texts)]
    scored_df = score_quality(
        create_df(spark, f"{DOCS_SCHEMA}, score string, _computed long", rows), model
    )
    assert scored_df.columns == ["doc_id", "text", "score", "_computed"]
    null, empty, blank, clean, duplicate, spam = (
        row["score"] for row in collect_records(scored_df)
    )
    assert 0 < null == empty == blank < 1
    assert clean == duplicate > 0.9 and spam < 0.1
    assert score_quality(create_df(spark, DOCS_SCHEMA, []), model).count() == 0


def test_scores_long_text_without_truncation(model):
    prefix = prose(1, 30_000)
    clean_score, spam_score = model.probabilities(
        [prefix.encode(), (prefix + generate_spam_text(2, 150_000)).encode()]
    )
    assert clean_score > 0.9 and spam_score < 0.1


def test_model_distinguishes_bigram_word_order(spark):
    bigrams = ("bites dog", "dog bites")
    texts = [f"{prose(n, 9)} {bigrams[n % 2]} {prose(1000 + n, 9)}" for n in range(400)]
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)])
    bigram_model = fit_quality_model(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), labels_df
    )
    held_out_scores = bigram_model.probabilities(
        [text.encode() for text in texts[300:]]
    )
    assert held_out_scores[::2].max() < 0.5 < held_out_scores[1::2].min()


def test_regularization_produces_sparse_weights(model):
    assert 0 < np.count_nonzero(model.weights) < 1000


def test_probability_defaults_to_one_half_without_labels(spark):
    untrained_model = fit_quality_model(
        create_df(spark, DOCS_SCHEMA, [(1, "a b")]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.probabilities([b"", b"a b"]).tolist() == [0.5, 0.5]


def test_batched_sparse_dot_products_match_per_text_dense_products():
    texts = [b"", b"a", b"It rains, it rains!", b"  ", prose(3, 40_000).encode(), b"a"]
    weights = np.random.default_rng(0).normal(size=(2, 256))
    products, ngram_counts = sparse_dot_products(
        extract_word_ngrams(texts, 3, 8), weights, len(texts)
    )
    for text, product, ngram_count in zip(texts, products, ngram_counts, strict=True):
        (vector,) = to_sparse_vectors(extract_word_ngrams([text], 3, 8), 1)
        assert np.allclose(product, weights[:, vector.buckets] @ vector.counts)
        assert ngram_count == vector.counts.sum()
    assert ngram_counts[2] == 6 * 6


def test_sample_respects_size_limit_and_keeps_minority_class_when_balanced(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(n, f"text {n}") for n in range(1000)])
    labels_df = create_df(
        spark, "doc_id long, label int", [(n, int(n < 5)) for n in range(1000)]
    )
    assert 30 <= sample_labelled_docs(docs_df, labels_df, 50).count() <= 50
    balanced_labels = [
        row["label"]
        for row in collect_records(
            sample_labelled_docs(docs_df, labels_df, 50, balanced=True)
        )
    ]
    assert sum(balanced_labels) == 5 and len(balanced_labels) <= 50
