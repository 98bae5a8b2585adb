"""Extract the main content of web pages by classifying each text block individually.

A decision tree classifies a block from its own and its neighbours' word counts and link densities
(Kohlschütter, Fankhauser and Nejdl, WSDM 2010), plus its markup zone and nesting position.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, xxhash64

from tallyhouse.llm.batches import (
    Columns,
    as_texts,
    map_batches,
    encode_utf8,
    with_computed_columns,
)
from tallyhouse.llm.decision_tree import Tree, fit_tree, predict
from tallyhouse.llm.html_blocks import FEATURES, flatten


def fit_block_tree(
    labelled: DataFrame, max_blocks: int = 50_000, max_depth: int = 8, min_leaf: int = 8
) -> Tree:
    """Fit a block classifier on pages with `html` and `main_text` (one block per line).

    At most `max_blocks` blocks are sampled by hash. Pages with a null `main_text` are ignored. If
    there are no training blocks, the tree keeps everything.
    """

    def label_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for html, main_text in zip(*map(as_texts, batch.columns), strict=True):
            texts, features = flatten(html)
            main_blocks = {" ".join(line.split()) for line in main_text.split("\n")}
            yield texts, list(features), [text in main_blocks for text in texts]

    pages = labelled.filter(isnotnull("main_text")).select(
        encode_utf8("html"), encode_utf8("main_text")
    )
    schema = "text string, features array<double>, is_main boolean"
    blocks = map_batches(pages.toDF("html", "main_text"), schema, label_blocks)
    sample = (
        blocks.orderBy(xxhash64(*blocks.columns))
        .limit(max_blocks)
        .drop("text")
        .toArrow()
    )
    features = np.reshape(sample["features"].to_pylist(), (-1, len(FEATURES)))
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with the blocks that the tree keeps from the full `html`, one per line.

    The text is empty if the page is null or no block is kept. Malformed HTML is parsed on a
    best-effort basis. All rows and other columns are preserved; an existing `text` is overwritten.
    """

    def extract_batch(column: pa.Array) -> Columns:
        texts, features = zip(*map(flatten, as_texts(column)), strict=True)
        bounds = np.cumsum([len(blocks) for blocks in texts])[:-1]
        keep_masks = np.split(predict(tree, np.concatenate(features)), bounds)
        return [list(map("\n".join, map(compress, texts, keep_masks)))]

    return with_computed_columns(
        pages, encode_utf8("html"), "text string", extract_batch
    )
