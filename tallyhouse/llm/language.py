"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al. (EACL 2017) and is trained by stochastic gradient descent. Held-out
texts are then used to calibrate its confidence and set the rejection threshold. Both steps augment
the data with short excerpts, since short texts are where misclassifications happen.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    Columns,
    map_batches,
    uniform,
    encode_utf8,
    with_computed_columns,
)
from tallyhouse.llm.features import Features, to_sparse_vectors, sparse_dot_products
from tallyhouse.llm.hashing import iter_chunk_batches, hash_spans, to_buckets
from tallyhouse.llm.training import (
    fit_with_parameter_mixing,
    sample_labelled_docs,
    build_shuffled_indices,
)
from tallyhouse.sources.storage import staged

UNDETERMINED = "und"

_SPACE = ord(" ")
_ASCII_NON_LETTERS = bytes(value for value in range(128) if not chr(value).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_EXCERPT_WORDS = (1, 2, 4, 12)
_CALIBRATION_FRACTION = 0.1
# Languages with fewer examples than this need them all for training, so none are held out.
_PLENTY = 20


def _normalize_letters(text: bytes) -> bytes:
    return text.decode(errors="ignore").lower().encode().translate(_TO_SPACES)


def extract_subwords(
    texts: Sequence[bytes], max_length: int, bits: int
) -> Iterator[Features]:
    """Hash each lowercased word, and the 2- to `max_length`-byte n-grams of it space-padded."""
    for batch in iter_chunk_batches(map(_normalize_letters, texts), margin=b" "):
        in_word = batch.data != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_buckets = to_buckets(hash_spans(batch.data, starts, ends), bits)
        yield Features(word_buckets, np.searchsorted(starts, batch.bounds), batch.rows)

        ngrams = batch.data.astype(np.uint64)
        is_valid = in_word[1:] | in_word[:-1]
        for length in range(2, max_length + 1):
            ngrams = ngrams[:-1] << np.uint64(8) | batch.data[length - 1 :]
            starts = np.flatnonzero(is_valid)
            buckets = to_buckets(ngrams.take(starts), bits)
            yield Features(buckets, np.searchsorted(starts, batch.bounds), batch.rows)
            is_valid = is_valid[:-1] & in_word[length - 1 : -1]


def _augment_with_excerpts(
    texts: list[bytes], labels: list[str], rng: np.random.Generator
) -> tuple[list[bytes], list[str]]:
    examples = list(zip(texts, labels, strict=True))
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        for count in _EXCERPT_WORDS:
            if count < len(words):
                start = rng.integers(len(words) - count + 1)
                examples.append((b" ".join(words[start : start + count]), label))
    return [text for text, _ in examples], [label for _, label in examples]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    longest_subword: int = 4
    hash_bits: int = 17
    dimensions: int = 16
    rate: float = 0.5
    least_steps: int = 12_000

    def features(self, texts: Sequence[bytes]) -> Iterator[Features]:
        """Extract hashed subword features from the texts."""
        return extract_subwords(texts, self.longest_subword, self.hash_bits)

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings (row per bucket) and output weights (row per language)."""
        return np.split(parameters.reshape(-1, self.dimensions), [2**self.hash_bits])

    def untrained(self, language_count: int) -> np.ndarray:
        """Initialise parameters with zero embeddings, so unseen subwords favour no language."""
        parameters = np.zeros(
            (2**self.hash_bits + language_count) * self.dimensions, np.float32
        )
        _, output_weights = self.layers(parameters)
        output_weights[:] = np.random.default_rng(0).normal(size=output_weights.shape)
        return parameters

    def train(
        self,
        parameters: np.ndarray,
        texts: list[bytes],
        classes: list[int],
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy by per-example SGD, decaying the learning rate to zero."""
        embeddings, output_weights = self.layers(parameters)
        examples = to_sparse_vectors(self.features(texts), len(texts))
        order = build_shuffled_indices(len(texts), self.least_steps, rng)
        learning_rates = np.linspace(self.rate, 0, len(order), dtype=np.float32)
        for row, lr in zip(order, learning_rates, strict=True):
            buckets, counts = examples[row]
            frequencies = counts / max(counts.sum(), 1)
            vectors = embeddings[buckets]
            mean = frequencies @ vectors
            error = _softmax(output_weights @ mean)
            error[classes[row]] -= 1
            embeddings[buckets] = vectors - frequencies[:, None] * (
                lr * error @ output_weights
            )
            # Every example updates the output layer, so it uses a lower learning rate.
            output_weights -= error[:, None] * (lr / self.dimensions * mean)


@dataclass(frozen=True)
class Calibration:
    """A softmax temperature that decreases with feature count, and a rejection threshold."""

    sharpness: float = 1.0
    half_evidence: float = 1.0
    least_confidence: float = 0.5

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities, given each text's feature count in `sizes`."""
        return _softmax(
            logits * (self.sharpness * sizes / (sizes + self.half_evidence))[:, None]
        )

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        sizes: np.ndarray,
        classes: np.ndarray,
        precision: float,
    ) -> "Calibration":
        """Minimise the log loss, then choose the lowest threshold that achieves `precision`.

        Errors in the more confident half are treated as label noise and lower the target to match.
        """

        def loss(candidate: Calibration) -> float:
            label_probs = candidate.probabilities(logits, sizes)[
                np.arange(len(classes)), classes
            ]
            # The regularisation term limits sharpness when no example is misclassified.
            return -np.log(label_probs + 1e-12).sum() + np.log(candidate.sharpness) ** 2

        grid = product(np.geomspace(0.25, 16, 19), np.geomspace(1, 256, 9))
        best = min((cls(*point) for point in grid), key=loss)
        confidence = best.probabilities(logits, sizes).max(axis=1)
        order = np.argsort(-confidence)
        precisions = np.cumsum((logits.argmax(axis=1) == classes)[order]) / np.arange(
            1, len(order) + 1
        )
        thresholds = confidence[order][
            precisions >= precision * precisions[len(order) // 2]
        ]
        return replace(
            best, least_confidence=max(thresholds.min(initial=1), cls.least_confidence)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size depends only on the settings and the number of languages.

    The logits of a text are the means of the rows of `tables` over its features, times `output`.
    """

    settings: TrainingConfig
    languages: tuple[str, ...]
    tables: np.ndarray
    output: np.ndarray
    calibration: Calibration = Calibration()

    @classmethod
    def of(
        cls,
        settings: TrainingConfig,
        languages: tuple[str, ...],
        parameters: np.ndarray,
    ):
        """Build a model, fusing its layers to reduce table lookups if there are few languages."""
        embeddings, output_weights = settings.layers(parameters)
        if len(languages) < settings.dimensions:
            return cls(
                settings,
                languages,
                output_weights @ embeddings.T,
                np.eye(len(languages)),
            )
        return cls(settings, languages, embeddings.T.copy(), output_weights.T)

    def logits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language logits and its feature count."""
        sums, sizes = sparse_dot_products(
            self.settings.features(texts), self.tables, len(texts)
        )
        return sums / np.maximum(sizes, 1)[:, None] @ self.output, sizes


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 20_000,
    precision: float = 0.99,
    epochs: int = 2,
    settings: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit a model of `lang` from `text`, calibrated so accepted predictions reach `precision`.

    At most `max_rows` documents are sampled by a hash of `doc_id`, balanced across languages. Rows
    with a null id or language are ignored, and examples are deduplicated.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    with staged(
        sample_labelled_docs(docs, labels_df, max_rows, balanced=True)
    ) as examples:
        counts = dict(examples.groupBy("label").count().collect())
        languages = tuple(sorted(counts))
        can_hold_out = col("label").isin(
            [lang for lang in languages if counts[lang] >= _PLENTY]
        )
        is_holdout = can_hold_out & (uniform("text") < _CALIBRATION_FRACTION)

        def train(parameters, texts, labels, rng) -> None:
            texts, labels = _augment_with_excerpts(texts, labels, rng)
            settings.train(
                parameters, texts, [languages.index(label) for label in labels], rng
            )

        initial_params = settings.untrained(len(languages))
        parameters = fit_with_parameter_mixing(
            examples.filter(~is_holdout), initial_params, train, epochs
        )
        model = LanguageModel.of(settings, languages, parameters)
        return _calibrate_model(model, examples.filter(is_holdout), precision)


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, precision: float
) -> LanguageModel:
    def score_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
        for example in batch.to_pylist():
            rng = np.random.default_rng(len(example["text"]))
            texts, labels = _augment_with_excerpts(
                [example["text"]], [example["label"]], rng
            )
            logits, sizes = model.logits(texts)
            yield list(logits), sizes, [
                model.languages.index(label) for label in labels
            ]

    schema = "logits array<double>, size double, class long"
    scored = map_batches(examples, schema, score_excerpts).toArrow()
    if not scored:
        return model
    logits, sizes, classes = (column.to_numpy() for column in scored.columns)
    return replace(
        model, calibration=Calibration.fit(np.stack(logits), sizes, classes, precision)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `rejected`, using only each row's full `text`.

    Rejected rows still get the most likely language, with ties broken alphabetically. A text that
    is null or has no letters is labelled 'und' with score 0 and rejected, as is every text if the
    model has no languages. All rows and other columns are preserved; existing output columns are
    overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(column: pa.Array) -> Columns:
        texts = column.to_pylist()
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if model.languages:
            has_letter = [
                any(map(str.isalpha, text.decode(errors="ignore"))) for text in texts
            ]
            probs = model.calibration.probabilities(*model.logits(texts))[has_letter]
            best[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return labels[best], score, score < model.calibration.least_confidence

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, encode_utf8("text"), schema, predict_batch)
