"""Text quality classification using logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., KDD 2013), whose L1 term leaves most weights at zero.
Scoring is one sparse dot product per text and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import Columns, encode_utf8, with_computed_columns
from tallyhouse.llm.features import Features, to_sparse_vectors
from tallyhouse.llm.hashing import iter_chunk_batches, mix_bits, hash_spans, to_buckets
from tallyhouse.llm.training import (
    fit_with_parameter_mixing,
    sample_labelled_docs,
    build_shuffled_indices,
)
from tallyhouse.sources.storage import staged

# Byte classes. _LOWER and above are word characters; non-ASCII bytes count as lowercase letters.
_SPACE, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(5)
# Added to a text's feature count, so that very short texts count as weak evidence.
_SMOOTHING = 64


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte.isupper():
        return _UPPER
    if byte.isdigit():
        return _DIGIT
    return _LOWER if byte.islower() or not byte.isascii() else _SYMBOL


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([value])) for value in range(256)], np.uint8
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def extract_word_ngrams(
    texts: Sequence[bytes], max_n: int, hash_bits: int
) -> Iterator[Features]:
    """Yield hashed n-grams of words and word shapes. A run of symbols also counts as a word.

    A shape encodes the classes of a word's first and last byte, whether it is one byte long, and
    whether it repeats the previous word. Shapes generalise to words not seen in training.
    """
    for batch in iter_chunk_batches(texts, margin=b" "):
        byte_classes = _BYTE_CLASSES.take(batch.data)
        coarse_classes = np.minimum(byte_classes, _LOWER)
        edges = np.flatnonzero(coarse_classes[1:] != coarse_classes[:-1]) + 1
        starts = edges[coarse_classes[edges] != _SPACE]
        ends = edges[coarse_classes[edges - 1] != _SPACE]
        bounds = np.searchsorted(starts, batch.bounds)

        word_hashes = hash_spans(_LOWERCASE_TABLE.take(batch.data), starts, ends)
        edge_classes = byte_classes[starts] * 8 + byte_classes[ends - 1]
        shapes = (
            edge_classes * 4
            + (ends - starts == 1) * 2
            + (word_hashes == _lag(word_hashes, bounds))
        )
        ngrams = []
        for unigrams in (word_hashes, shapes.astype(np.uint64)):
            ngrams.append(unigrams)
            for _ in range(max_n - 1):
                ngrams.append(mix_bits(_lag(ngrams[-1], bounds)) + unigrams)
        buckets = to_buckets(np.stack(ngrams, axis=1).ravel(), hash_bits)
        yield Features(buckets, bounds * len(ngrams), batch.rows)


def _lag(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous value at each position, or a sentinel at the start of a chunk."""
    shifted = np.concatenate([np.ones(1, values.dtype), values])
    shifted[bounds] = 1
    return shifted[:-1]


def _logistic(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FtrlConfig:
    """Feature, learning rate and regularisation settings for FTRL-Proximal training."""

    longest_ngram: int = 2
    hash_bits: int = 18
    alpha: float = 8.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.001
    least_steps: int = 4000

    def vectors(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a sparse vector per text: bucket indices and the square roots of their frequencies.

        This gives long texts roughly unit L2 norm and keeps common words from dominating rare ones.
        """
        count_vectors = to_sparse_vectors(
            extract_word_ngrams(texts, self.longest_ngram, self.hash_bits), len(texts)
        )
        return [
            (indices, np.sqrt(counts / (counts.sum() + _SMOOTHING)))
            for indices, counts in count_vectors
        ]

    def leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss over all gradients seen so far.

        As in the paper, `z` accumulates adjusted gradients and `n` accumulates squared gradients.
        """
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def train(
        self,
        state: np.ndarray,
        texts: list[bytes],
        labels: list[int],
        rng: np.random.Generator,
    ) -> None:
        """Update the `z` and `n` accumulators in place for each example. The last weight is the bias."""
        z_state, n_state = state.reshape(2, -1)
        examples = self.vectors(texts)
        for row in build_shuffled_indices(len(texts), self.least_steps, rng):
            indices, values = map(np.append, examples[row], (-1, 1))
            z, n = z_state[indices], n_state[indices]
            weights = self.leader(z, n)
            gradient = (_logistic(weights @ values) - labels[row]) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
            z_state[indices], n_state[indices] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one weight per hash bucket, so its size is independent of the corpus."""

    settings: FtrlConfig
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        margins = [
            self.weights[indices] @ values
            for indices, values in self.settings.vectors(texts)
        ]
        return _logistic(np.array(margins, float) + self.bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    epochs: int = 2,
    config: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model predicting the 0/1 `label_col` of `labels` from `docs.text`, joined on `doc_id`.

    At most `max_rows` labelled documents are used, sampled by a hash of the id. Null ids and labels
    other than 0 and 1 are ignored, examples are deduplicated, and a document with both labels
    counts once for each. With no training examples, the model scores every text 0.5.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    sample = sample_labelled_docs(
        docs, int_labels.filter(col("label").isin(0, 1)), max_rows
    )
    initial_state = np.zeros(2 * (2**config.hash_bits + 1), np.float32)
    with staged(sample) as examples:
        state = fit_with_parameter_mixing(examples, initial_state, config.train, epochs)
    weights = config.leader(*state.reshape(2, -1))
    return QualityModel(config, weights[:-1], float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add each row's predicted probability of label 1, computed only from its full `text`.

    Null and empty texts are scored by the bias alone. All rows and other columns are preserved; an
    existing `output_col` column is replaced.
    """

    def score_texts(texts: pa.Array) -> Columns:
        return [model.probabilities(texts.to_pylist())]

    return with_computed_columns(
        docs, encode_utf8("text"), f"`{output_col}` double", score_texts
    )
