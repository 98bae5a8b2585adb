"""A run-length Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza (SODA 2018). Repetitive text has few runs, and
matches need explicit comparison only where the index traversal reaches the start of a run.
"""

from collections.abc import Sequence

import numpy as np

_END_SENTINEL = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    `text` must end with a sentinel. Sentinels sort first, ordered by position.
    """
    suffix_array = np.argsort(text, kind="stable")
    keys = np.where(
        text[suffix_array] == _END_SENTINEL,
        suffix_array - len(text),
        text[suffix_array],
    )
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    prefix_length = 1
    while True:
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        if not len(tied):
            return suffix_array
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_length]
        key_order = np.argsort(keys, kind="stable")
        suffix_array[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            prefix_length * 2,
        )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        symbols = text[left]
        matched = np.flatnonzero((symbols == text[right]) & (symbols != _END_SENTINEL))
        active = active[matched]
        left = left[matched] + 1
        right = right[matched] + 1
        lengths[active] += 1
    return lengths


class RunIndex:
    """A phrase index that stores a few values per BWT run, without the text or suffix array.

    Positions are offsets into the concatenated phrases, with a sentinel after each phrase.
    """

    def __init__(self, phrases: Sequence[bytes]):
        phrase_lengths = np.array([len(phrase) for phrase in phrases])
        self.ends = np.cumsum(phrase_lengths + 1) - 1
        self.starts = self.ends - phrase_lengths
        text = np.frombuffer(b" ".join([*phrases, b""]), np.uint8).astype(np.int16)
        text[self.ends] = _END_SENTINEL

        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self.run_heads = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]])
        run_lengths = np.diff(self.run_heads, append=len(text))
        head_samples = suffix_array[self.run_heads]
        tail_samples = suffix_array[self.run_heads + run_lengths - 1]

        # LF mapping (one step back in the text) keeps each run contiguous and sorts runs by symbol.
        symbol_order = np.argsort(bwt[self.run_heads], kind="stable")
        self._targets, predecessors = np.empty((2, len(symbol_order)), np.int64)
        self._targets[symbol_order] = (
            np.cumsum(run_lengths[symbol_order]) - run_lengths[symbol_order]
        )
        predecessors[symbol_order] = np.roll(symbol_order, 1)
        # Sentinels sort by position instead, so the last one directly precedes the smallest symbol.
        follows_sentinel = bwt[self.run_heads[predecessors]] == _END_SENTINEL
        self._restart_sources = np.where(
            follows_sentinel, self.ends[-1], tail_samples[predecessors] - 1
        )
        self._restart_lengths = _common_prefix_lengths(
            text, head_samples - 1, self._restart_sources
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and length of each position's longest match with a smaller suffix.

        All phrases are traversed together, from last byte to first. Within a run the match extends
        by one byte; at a run head it restarts from a sampled run end.
        """
        sources, lengths = np.zeros((2, self.ends[-1] + 1), np.int64)
        phrase_lengths = self.ends - self.starts
        rows = np.argsort(-phrase_lengths)
        position = self.ends[rows]
        source = self.ends[rows - 1]
        length = np.zeros_like(rows)
        for step in range(phrase_lengths.max()):
            num_active = np.count_nonzero(phrase_lengths > step)
            position = position[:num_active] - 1
            source = source[:num_active] - 1
            rows = rows[:num_active]
            length = length[:num_active] + 1
            runs = np.searchsorted(self.run_heads, rows, "right") - 1
            run_offsets = rows - self.run_heads[runs]
            at_head = np.flatnonzero(run_offsets == 0)
            source[at_head] = self._restart_sources[runs[at_head]]
            length[at_head] = self._restart_lengths[runs[at_head]]
            sources[position], lengths[position] = source, length
            rows = self._targets[runs] + run_offsets
        return sources, lengths

    def repeats(self, min_length: int) -> np.ndarray:
        """Return a mask of positions whose `min_length`-byte substring also starts earlier.

        Matches of at least that length link all occurrences of a substring. The first is not marked.
        """
        sources, lengths = self.matching_statistics()
        positions = np.arange(len(sources))
        matched = np.flatnonzero(lengths >= min_length)
        roots = positions.copy()
        ancestors = sources[matched]
        while not np.array_equal(roots[matched], ancestors):
            roots[matched] = ancestors
            ancestors = roots[ancestors]
        earliest = positions.copy()
        np.minimum.at(earliest, ancestors, matched)
        return earliest[roots] < positions
