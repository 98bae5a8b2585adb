"""Bounded sampling of labelled texts and distributed model training."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, lit, pmod, xxhash64

from tallyhouse.llm.batches import (
    Columns,
    to_numpy_arrays,
    map_groups,
    uniform,
    encode_utf8,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.storage import releasing_shuffles

# Updates the parameters in place using the texts and labels of one shard.
Trainer = Callable[[np.ndarray, list[bytes], list, np.random.Generator], None]

_SHARD_BYTES = 4 << 20
_BLOCK_SIZE = 1024


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout set, based on its id hash; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to `max_rows` labelled documents as distinct (`label`, binary `text`) rows.

    `labels` has `doc_id` and `label` columns; rows with a null in either are ignored. A `balanced`
    sample gives each label an equal quota, taking all rows of labels that fall below it.
    """
    labels = labels.select("doc_id", "label").dropna()
    if balanced:
        label_counts = labels.groupBy("label").count()
        labels = lookup(labels, label_counts, ["label"])
        quota = max_rows / max(label_counts.count(), 1)
    else:
        labels = labels.withColumn("count", lit(labels.count()))
        quota = max_rows
    sampled_labels = (
        labels.withColumn("place", uniform("doc_id") * col("count"))
        .filter(col("place") < quota)
        .distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    # The `max_rows` limit above bounds the broadcast size.
    examples = texts.join(broadcast(sampled_labels.select("doc_id", "label")), "doc_id")
    return examples.select("label", "text").distinct()


def fit_with_parameter_mixing(
    examples: DataFrame, parameters: np.ndarray, train: Trainer, epochs: int
) -> np.ndarray:
    """Fit a model using iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

    In each epoch, every shard trains its own copy of the parameters and the deltas are averaged.
    Sharding, ordering and random numbers are deterministic for the given texts, so retried tasks
    produce the same result.
    """
    (total_bytes,) = examples.agg(F.sum(length("text") + 1)).first()
    if not total_bytes:
        return parameters
    num_shards = ceil(total_bytes / _SHARD_BYTES)
    shard_id = pmod(xxhash64("text"), lit(num_shards)).cast("int")
    sharded = examples.repartitionById(num_shards, shard_id).sortWithinPartitions(
        "text", "label"
    )
    with releasing_shuffles(examples.sparkSession):
        for seed in range(epochs):
            parameters = (
                parameters
                + _sum_parameter_deltas(sharded, parameters, train, seed) / num_shards
            )
    return parameters


def _sum_parameter_deltas(
    sharded: DataFrame, parameters: np.ndarray, train: Trainer, seed: int
) -> np.ndarray:
    """Train each shard and sum the deltas by block on the executors, collecting only the totals."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["label"].to_pylist()
        if texts:
            trained = parameters.copy()
            train(trained, texts, labels, np.random.default_rng(seed))
            blocks = np.split(
                trained - parameters, range(_BLOCK_SIZE, len(parameters), _BLOCK_SIZE)
            )
            yield pa.record_batch({"block": np.arange(len(blocks)), "change": blocks})

    def sum_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        block_ids, deltas = to_numpy_arrays(batch, "block", "change")
        groups = np.split(deltas, bounds[1:-1])
        yield block_ids[bounds[:-1]], [
            np.stack(group).sum(axis=0, dtype=float) for group in groups
        ]

    deltas = sharded.mapInArrow(train_shard, "block long, change array<float>")
    sums = map_groups(
        deltas, ["block"], "block long, change array<double>", sum_blocks
    ).toArrow()
    return np.concatenate(
        sums.sort_by("block")["change"].to_numpy(), dtype=parameters.dtype
    )


def build_shuffled_indices(
    count: int, min_steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Concatenate full random permutations of `count` indices to cover at least `min_steps` steps."""
    return np.concatenate(
        [rng.permutation(count) for _ in range(ceil(min_steps / count))]
    )
