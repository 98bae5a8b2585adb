"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

A corpus-wide index does not fit on one machine, so the index is sharded by content:

1. Split texts into anchored phrases. Equal windows have equal anchors, so only phrases with a
   recurring anchor are duplicate candidates. This step shuffles hashes and positions, not text.
2. Reduce the candidates to a dictionary of the first occurrence of each distinct phrase, as in
   prefix-free parsing. Skewed anchors with too many phrases are split using longer anchors.
3. Build a run-length index for each dictionary shard. Its matching statistics identify the first
   occurrence of each window; all other candidate windows are repeats.

Hashes are used only to partition phrases. Window equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.llm.batches import (
    Columns,
    to_numpy_arrays,
    concat_ranges,
    unique_column_name,
    map_batches,
    map_groups,
    encode_utf8,
    with_computed_columns,
)
from tallyhouse.llm.phrases import Phrases, split_into_phrases
from tallyhouse.llm.run_index import RunIndex
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.storage import materialize, releasing_shuffles, staged

_TEXT_KEY = ["doc", "variant"]
_POSITION_KEY = [*_TEXT_KEY, "start"]
_PHRASE_SCHEMA = (
    "anchor long, phrase binary, periodic boolean, doc long, variant int, start long"
)
_MAX_ID = 2**63 - 1
# Pack each span of window positions as start * _SPAN_PACKING_BASE + end to reduce shuffle size.
_SPAN_PACKING_BASE = 2**32

Span = tuple[int, int]


def _text_key() -> list[Column]:
    """Return key expressions that identify and order texts, even with null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        F.hash(encode_utf8("text")),
    ]


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _unpack_spans(packed_spans: pa.ListScalar) -> list[Span]:
    values = packed_spans.values.to_numpy().tolist() if packed_spans.is_valid else []
    return _merged(divmod(value, _SPAN_PACKING_BASE) for value in values)


def _subtract_spans(spans: list[Span], excluded: list[Span]) -> list[Span]:
    """Subtract `excluded` from `spans`. Each list must be disjoint, with `excluded` inside `spans`."""
    edges = sorted(edge for span in (*spans, *excluded) for edge in span)
    return [
        (start, end)
        for start, end in zip(edges[::2], edges[1::2], strict=True)
        if start < end
    ]


def _find_candidate_windows(
    texts: DataFrame, window_size: int, anchor_choices: int
) -> DataFrame:
    """Return each text's spans of windows with a recurring anchor, omitting texts with none."""

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        if not (
            chunks := list(
                split_into_phrases(
                    map(bytes, batch["text"]), window_size, anchor_choices
                )
            )
        ):
            return
        phrases = Phrases(*map(np.concatenate, zip(*chunks, strict=True)))
        _, first_indices, counts = np.unique(
            phrases.anchors, return_index=True, return_counts=True
        )
        is_candidate = np.ones(len(phrases.anchors), bool)
        is_candidate[first_indices] = (counts > 1) | phrases.periodic[first_indices]
        # Only an anchor's first entry in each batch is partitioned by the anchor itself. The rest
        # are already known candidates, so their keys are salted to avoid skew.
        partition_keys = phrases.anchors + np.arange(len(is_candidate))
        partition_keys[first_indices] = phrases.anchors[first_indices]
        text_keys = [
            column[phrases.rows] for column in to_numpy_arrays(batch, *_TEXT_KEY)
        ]
        yield partition_keys, is_candidate, *text_keys, phrases.starts * _SPAN_PACKING_BASE + phrases.ends

    # Sort so that a retried task gets the same batches, and therefore the same partition keys.
    schema = "route long, known boolean, doc long, variant int, windows long"
    entries = map_batches(
        texts.sortWithinPartitions(*_TEXT_KEY), schema, extract_anchors
    )
    is_shared = count("*").over(Window.partitionBy("route")) > 1
    candidates = entries.withColumn("shared", is_shared).filter(
        col("known") | col("shared")
    )
    return candidates.groupBy(*_TEXT_KEY).agg(collect_set("windows").alias("suspects"))


def _extract_candidate_runs(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract each run of candidate windows as a single `phrase` with its position."""

    def extract_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        runs, rows, starts = [], [], []
        for row, text in enumerate(map(bytes, batch["text"])):
            for start, end in _unpack_spans(batch["suspects"][row]):
                runs.append(text[start : end + window_size - 1])
                rows.append(row)
                starts.append(start)
        yield runs, *(
            column[rows] for column in to_numpy_arrays(batch, *_TEXT_KEY)
        ), starts

    schema = "phrase binary, doc long, variant int, start long"
    return map_batches(
        lookup(texts, candidates, _TEXT_KEY, "inner"), schema, extract_runs
    )


def _build_phrase_dictionary(
    runs: DataFrame,
    window_size: int,
    anchor_choices: int,
    max_per_anchor: int,
    stack: ExitStack,
) -> DataFrame:
    """Return the first occurrence of each distinct phrase, recursively splitting skewed anchors.

    Recursion stops at one anchor choice, where an anchor covers the whole window and has one phrase.
    """

    def split_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts, (docs, variants, offsets) = batch["phrase"].to_pylist(), to_numpy_arrays(
            batch, *_POSITION_KEY
        )
        for anchors, rows, starts, ends, periodic in split_into_phrases(
            texts, window_size, anchor_choices
        ):
            spans = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
            phrases = [
                texts[row][start : end + window_size - 1] for row, start, end in spans
            ]
            yield anchors, phrases, periodic, docs[rows], variants[rows], offsets[
                rows
            ] + starts

    occurrences = map_batches(runs, _PHRASE_SCHEMA, split_runs).groupBy(
        "anchor", "phrase"
    )
    dictionary = occurrences.agg(
        F.max("periodic").alias("periodic"), F.min(struct(*_POSITION_KEY)).alias("at")
    )
    dictionary = stack.enter_context(
        staged(dictionary.select("anchor", "phrase", "periodic", "at.*"))
    )
    skewed_anchors = (
        dictionary.groupBy("anchor").count().filter(col("count") > max_per_anchor)
    )
    skewed_anchors = stack.enter_context(staged(skewed_anchors.select("anchor")))
    if anchor_choices == 1 or skewed_anchors.isEmpty():
        return dictionary
    skewed, unskewed = (
        lookup(dictionary, skewed_anchors, ["anchor"], how) for how in ("semi", "anti")
    )
    return unskewed.union(
        _build_phrase_dictionary(
            skewed, window_size, max(anchor_choices // 4, 1), max_per_anchor, stack
        )
    )


def _find_first_occurrence_windows(
    dictionary: DataFrame, window_size: int
) -> DataFrame:
    """Return each text's spans of dictionary windows that have no earlier occurrence."""

    def search_shard(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        docs, variants, starts, periodic = to_numpy_arrays(
            batch, *_POSITION_KEY, "periodic"
        )
        window_counts = pc.binary_length(batch["phrase"]).to_numpy() - window_size + 1
        group_sizes = np.diff(bounds)
        is_unique = (np.repeat(group_sizes, group_sizes) == 1) & ~periodic
        yield docs[is_unique], variants[is_unique], (
            starts * _SPAN_PACKING_BASE + starts + window_counts
        )[is_unique]

        rows = np.lexsort((starts, variants, docs))
        if not len(rows := rows[~is_unique[rows]]):
            return
        index = RunIndex(batch["phrase"].take(rows).to_pylist())
        window_starts = np.repeat(index.starts, window_counts[rows]) + concat_ranges(
            window_counts[rows]
        )
        is_first = np.zeros(index.ends[-1] + 1, bool)
        is_first[window_starts] = ~index.repeats(window_size)[window_starts]
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        phrase_indices = np.searchsorted(index.ends, span_starts)
        rows = rows[phrase_indices]
        offsets = starts[rows] - index.starts[phrase_indices]
        yield docs[rows], variants[rows], (
            span_starts + offsets
        ) * _SPAN_PACKING_BASE + span_ends + offsets

    first_windows = map_groups(
        dictionary, ["anchor"], "doc long, variant int, windows long", search_shard
    )
    return first_windows.groupBy(*_TEXT_KEY).agg(
        collect_list("windows").alias("originals")
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, max_per_anchor: int
) -> DataFrame:
    """Return each text's maximal byte spans covered by repeated windows, omitting texts with none."""

    def compute_byte_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        spans = []
        for candidate_spans, first_spans in zip(
            batch["suspects"], batch["originals"], strict=True
        ):
            repeated = _subtract_spans(
                _unpack_spans(candidate_spans), _unpack_spans(first_spans)
            )
            spans.append(
                _merged((start, end + window_size - 1) for start, end in repeated)
            )
        yield batch["doc"], batch["variant"], spans

    anchor_choices = max(window_size * 2 // 3, 1)
    with releasing_shuffles(texts.sparkSession), ExitStack() as stack:
        candidates = stack.enter_context(
            staged(_find_candidate_windows(texts, window_size, anchor_choices))
        )
        runs = stack.enter_context(
            staged(_extract_candidate_runs(texts, candidates, window_size))
        )
        dictionary = _build_phrase_dictionary(
            runs, window_size, anchor_choices, max_per_anchor, stack
        )
        joined = candidates.join(
            _find_first_occurrence_windows(dictionary, window_size), _TEXT_KEY, "left"
        )
        schema = "doc long, variant int, spans array<struct<start: long, end: long>>"
        return materialize(
            map_batches(joined, schema, compute_byte_spans).filter(size("spans") > 0)
        )


def _cut_out(column: pa.Array) -> Columns:
    kept_bytes = [None] * len(column)
    kept_texts = [None] * len(column)
    for row, doc in enumerate(column.to_pylist()):
        if doc:
            removed = [(span["start"], span["end"]) for span in doc["spans"]]
            text = doc["text"]
            segments = [
                text[start:end]
                for start, end in _subtract_spans([(0, len(text))], removed)
            ]
            kept_bytes[row] = b"".join(segments)
            kept_texts[row] = "".join(
                segment.decode(errors="ignore") for segment in segments
            )
    return kept_bytes, kept_texts


def mark_repeats(
    docs: DataFrame, min_bytes: int = 100, max_per_anchor: int = 1024
) -> DataFrame:
    """Mark the bytes of `text` covered by a `min_bytes`-byte substring that also starts earlier.

    Earlier means a smaller `doc_id` or a smaller offset in the same text, including overlaps.
    Matches are evaluated on the original input and never cross document boundaries.
    `max_per_anchor` limits how many phrases must share one index and does not affect the result.
    The following columns are added, replacing any with the same names:

    - `removed_spans`: the maximal spans of repeated bytes, as UTF-8 offsets `start` and `end`;
    - `kept_bytes`: the remaining bytes, in order;
    - `kept_text`: the remaining bytes decoded, dropping characters split by a span boundary.

    Null text is treated as empty, but its `kept_text` is null. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort last, and different texts with
    the same id are ordered by hash.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must be at least one byte long")
    texts = docs.select(*_text_key(), encode_utf8("text")).toDF(*_TEXT_KEY, "text")
    doc_col, variant_col, spans_col = (
        unique_column_name(docs, name) for name in ("doc", "variant", "spans")
    )
    repeated_spans = _find_repeated_spans(texts, min_bytes, max_per_anchor).toDF(
        doc_col, variant_col, spans_col
    )
    keyed = docs.withColumns(
        dict(zip((doc_col, variant_col), _text_key(), strict=True))
    )
    marked = lookup(keyed, repeated_spans, [doc_col, variant_col])

    # Serialize only texts with spans to remove to the Python workers.
    payload = struct(encode_utf8("text").alias("text"), col(spans_col).alias("spans"))
    schema = "kept_bytes binary, kept_text string"
    deduplicated = with_computed_columns(
        marked, when(isnotnull(spans_col), payload), schema, _cut_out
    )
    output_columns = {
        "removed_spans": coalesce(spans_col, array()),
        "kept_bytes": coalesce("kept_bytes", encode_utf8("text")),
        "kept_text": coalesce("kept_text", "text"),
    }
    return deduplicated.withColumns(output_columns).drop(
        doc_col, variant_col, spans_col
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace `text` with the `kept_text` from `mark_repeats`, preserving the input columns.

    Documents whose text is entirely removed are dropped. Those already null or empty are kept.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    marked = mark_repeats(docs.select("doc_id", "text", other_columns), min_bytes)
    remaining = marked.filter((size("removed_spans") == 0) | (col("kept_text") != ""))
    output_columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": col("kept_text")
    }
    return remaining.select(
        [column.alias(name) for name, column in output_columns.items()]
    )
