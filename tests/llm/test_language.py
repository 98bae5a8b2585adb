"""Test language identification: held-out accuracy, calibration and edge cases."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    Calibration,
    TrainingConfig,
    LanguageModel,
    fit_language_model,
    identify_languages,
    extract_subwords,
)
from tests.llm.support import DOCS_SCHEMA, by_id
from tests.support import create_df, collect_records

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark, documents):
    return fit_language_model(create_df(spark, LABELLED_DOCS_SCHEMA, documents[:700]))


def test_predicts_language_of_held_out_documents(spark, generated_export, documents):
    actual = by_id(queries.document_languages(spark, generated_export))
    assert len(actual) == len(documents)
    held_out = [doc for doc in documents if actual[doc["doc_id"]]["held_out"]]
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, model, documents
):
    rng = random.Random(0)
    words = [
        (0, word, doc["lang"])
        for doc in documents[700:]
        for word in rng.choices(doc["text"].split(), k=10)
    ]
    rows = collect_records(
        identify_languages(create_df(spark, LABELLED_DOCS_SCHEMA, words), model)
    )
    correct = np.array([row["lang_pred"] == row["lang"] for row in rows])
    rejected = np.array([row["rejected"] for row in rows])
    assert abs(np.mean([row["score"] for row in rows]) - correct.mean()) < 0.05
    assert correct[~rejected].mean() > 0.94 and correct[rejected].mean() < 0.7


def test_label_noise_does_not_cause_rejection_of_confident_predictions():
    rng = np.random.default_rng(0)
    logits = np.c_[rng.uniform(3, 9, 4000), np.zeros(4000)]
    sizes = np.full(4000, 500.0)
    labels = (rng.random(4000) < 0.03).astype(int)
    calibration = Calibration.fit(logits, sizes, labels, 0.99)
    accepted = (
        calibration.probabilities(logits, sizes).max(axis=1)
        >= calibration.least_confidence
    )
    assert accepted.mean() > 0.99


def test_edge_case_rows_have_defined_results(spark, model, documents):
    german, french = (
        " ".join(doc["text"] for doc in documents if doc["lang"] == lang)
        for lang in ("de", "fr")
    )
    texts = [
        None,
        "",
        "12 + 3 = 15 € 😀",
        "漢字",
        german,
        german,
        german[:20_000] + french,
    ]
    rows = [(None, text, "old") for text in texts]
    actual = collect_records(
        identify_languages(
            create_df(spark, f"{DOCS_SCHEMA}, score string", rows), model
        )
    )
    predictions = [(row["lang_pred"], row["score"], row["rejected"]) for row in actual]
    assert predictions[:3] == [("und", 0, True)] * 3
    assert predictions[3][0] in model.languages and predictions[3][2]
    assert predictions[4] == predictions[5] and [
        predictions[5][0],
        predictions[6][0],
    ] == ["de", "fr"]
    assert identify_languages(create_df(spark, DOCS_SCHEMA, []), model).count() == 0


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "und"),
        ([(1, "the cat", None), (None, "the cat", "en")], "und"),
        ([(1, "der Hund", "de")], "de"),
        ([(1, "the cat", "en"), (2, "le chien", "fr"), (3, None, "es")] * 2, "en"),
    ],
)
def test_handles_little_or_no_training_data(spark, examples, expected):
    small_model = fit_language_model(
        create_df(spark, LABELLED_DOCS_SCHEMA, examples),
        settings=TrainingConfig(least_steps=200),
    )
    (row,) = collect_records(
        identify_languages(
            create_df(spark, DOCS_SCHEMA, [(9, "The cat.")]), small_model
        )
    )
    assert row["lang_pred"] == expected


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    def featurize(text: str) -> list[int]:
        return sorted(
            np.concatenate(
                [part.buckets for part in extract_subwords([text.encode()], 4, 30)]
            )
        )

    assert featurize("Été, CAT!") == sorted(featurize("été") + featurize("cat"))
    assert len(featurize("cat")) == 1 + 4 + 3 + 2


@pytest.mark.parametrize("count", [2, 6])
def test_logits_equal_softmax_weights_times_mean_embedding(count):
    config = TrainingConfig(hash_bits=6, dimensions=4)
    parameters = np.random.default_rng(0).normal(size=config.untrained(count).shape)
    embeddings, softmax_weights = config.layers(parameters)
    buckets = np.concatenate([part.buckets for part in config.features([b"one two"])])
    logits, _ = LanguageModel.of(config, tuple("abcdef"[:count]), parameters).logits(
        [b"one two"]
    )
    assert np.allclose(logits[0], softmax_weights @ embeddings[buckets].mean(axis=0))
