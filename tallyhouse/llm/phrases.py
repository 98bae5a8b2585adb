"""Split texts into overlapping phrases, so that identical windows get the same phrase anchor.

A window is a fixed-length byte span. Its anchor is its minimizer (Roberts et al., 2004): the
smallest hash among its `num_ngrams` equal-length substrings. Consecutive windows with the same
anchor form a phrase. Every window belongs to exactly one phrase.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import concat_ranges
from tallyhouse.llm.hashing import iter_chunk_batches, hash_spans


class Phrases(NamedTuple):
    """A batch of phrases. Phrase i has the windows of text `rows[i]` starting in `[starts[i], ends[i])`.

    A phrase can contain duplicate windows only if it is flagged as `periodic`.
    """

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_phrases(
    texts: Iterable[bytes], window_size: int, num_ngrams: int
) -> Iterator[Phrases]:
    """Yield the phrases of the texts in batches. Each phrase has at most `window_size` windows."""
    ngram_size = window_size - num_ngrams + 1
    for batch in iter_chunk_batches(texts, overlap=window_size - 1):
        size = len(batch.data)
        hashes = hash_spans(
            batch.data, slice(size - ngram_size + 1), slice(ngram_size, None)
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, num_ngrams)

        start_limits = batch.bounds[1:] - window_size + 1
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[batch.bounds] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]

        # If the anchor is unchanged after its n-gram leaves the window, it must occur again.
        anchor_repeats = (hashes[: len(anchors)] == anchors) & ~is_boundary[
            1 : len(anchors) + 1
        ]
        periodic = np.zeros(len(starts), bool)
        periodic[np.searchsorted(ends, np.flatnonzero(anchor_repeats), "right")] = True

        chunk_idx = np.searchsorted(batch.bounds, starts, "right") - 1
        counts = np.where(
            starts < start_limits[chunk_idx],
            (ends - starts + window_size - 1) // window_size,
            0,
        )
        run_idx = np.repeat(np.arange(len(starts)), counts)
        starts = starts[run_idx] + concat_ranges(counts) * window_size
        ends = np.minimum(ends[run_idx], starts + window_size)
        chunk_idx = chunk_idx[run_idx]
        rows = batch.rows[chunk_idx]
        shift = batch.offsets[chunk_idx] - batch.bounds[chunk_idx]
        yield Phrases(
            anchors[starts], rows, starts + shift, ends + shift, periodic[run_idx]
        )
