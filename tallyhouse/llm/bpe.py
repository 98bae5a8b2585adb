"""Byte-level BPE encoding and decoding with a given table of merge ranks.

The distinct pre-tokens in a batch of texts share one doubly linked list of symbols. A bucket queue
holds the positions of mergeable pairs by rank, and a hierarchical bitmap finds the lowest non-empty
bucket. Each bucket is merged in one vectorized step that skips stale entries. The cost scales with
the total number of bytes, so even a pre-token of millions of bytes needs no special handling.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import Columns, as_texts, encode_utf8, with_computed_columns
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN, split

_WORD_BITS = 64


class RankQueue:
    """Bucket priority queue of positions, keyed by merge rank.

    Each bitmap level has one bit set for every non-zero word in the level below.
    """

    def __init__(self, rank_count: int):
        self._rank_count = rank_count
        self._rank_type = np.min_scalar_type(rank_count)
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * (rank_count // _WORD_BITS + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * (len(self._bitmaps[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return bool(self._bitmaps[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket, skipping the sentinel rank `rank_count`."""
        order = ranks.astype(self._rank_type).argsort(kind="stable")
        ranks = np.concatenate([ranks[order], [self._rank_count]])
        positions = positions[order]
        (run_ends,) = (ranks[1:] != ranks[:-1]).nonzero()
        spans = pairwise([0, *(run_ends + 1).tolist()])
        for rank, (start, end) in zip(ranks[run_ends].tolist(), spans, strict=True):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for bitmap in self._bitmaps:
            rank, bit = divmod(rank, _WORD_BITS)
            bitmap[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and all its positions, using one find-first-set per bitmap level."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id.

    `size` is the maximum rank plus one, and doubles as the "no token" sentinel rank.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )

        merges = [(self._pair_key(self.size, self.size), self.size)]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    merges.append(
                        (self._pair_key(ranks[token[:i]], ranks[token[i:]]), rank)
                    )
        self._pair_keys, self._pair_ranks = np.array(sorted(merges)).T.copy()

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a rank file with one Base64 token and its rank per line."""
        fields = Path(path).read_bytes().split()
        ranks = zip(
            map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True
        )
        return cls(dict(ranks), pattern)

    def _pair_key(self, left, right):
        return left * (self.size + 1) + right

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merged token id for each adjacent pair, or `size` if there is no merge."""
        keys = self._pair_key(np.asarray(left, np.int64), right)
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], self.size
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as token ids, merging each distinct pre-token only once."""
        pre_token_to_index = defaultdict(count().__next__)
        indices, text_offsets = array("i"), [0]
        for text in texts:
            indices.extend(
                map(pre_token_to_index.__getitem__, split(self.pattern, text))
            )
            text_offsets.append(len(indices))
        symbols = _SymbolList(
            self, [pre_token.encode() for pre_token in pre_token_to_index]
        )
        ids = symbols.merge_all().take(np.frombuffer(indices, np.intc))
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


class _SymbolList:
    """Doubly linked list of the symbols of many pre-tokens, delimited by sentinel nodes."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: Sequence[bytes]):
        self._vocabulary = vocabulary
        self._none = vocabulary.size
        # A pre-token already in the vocabulary is never split, so it needs only one node.
        token_ids = np.array(
            [vocabulary.ranks.get(piece, -1) for piece in pre_tokens], np.int32
        )
        pieces = [
            piece[:1] if piece in vocabulary.ranks else piece for piece in pre_tokens
        ]
        self._barriers = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        self._tokens = vocabulary.byte_ranks[
            np.frombuffer(b" ".join([b"", *pieces, b""]), "u1")
        ]
        self._tokens[self._barriers] = self._none
        self._tokens[self._barriers[:-1][token_ids >= 0] + 1] = token_ids[
            token_ids >= 0
        ]

        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.full_like(self._tokens, self._none)
        self._pair_ranks[:-1] = vocabulary.merged(self._tokens[:-1], self._tokens[1:])
        self._queue = RankQueue(vocabulary.size)
        self._queue.push(self._pair_ranks, positions)

    def merge_all(self) -> pa.ListArray:
        """Apply all merges by ascending rank, leftmost first, and return each pre-token's ids."""
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._pair_ranks[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions))
        is_token = self._tokens != self._none
        offsets = np.cumsum(is_token, dtype=np.int32)[self._barriers]
        return pa.ListArray.from_arrays(offsets, self._tokens[is_token])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at the sorted positions, with the same result as merging sequentially."""
        starts = self._without_overlaps(positions)
        ends = self._after[starts]
        lefts = self._before[starts]
        rights = self._after[ends]
        left_tokens = self._tokens[lefts]
        (adjacent,) = (lefts[1:] == ends[:-1]).nonzero()
        lefts[adjacent + 1], left_tokens[adjacent + 1] = starts[adjacent], rank
        left_ranks = self._vocabulary.merged(left_tokens, rank)
        right_ranks = self._vocabulary.merged(rank, self._tokens[rights])

        # A new lower-ranked pair takes priority, so requeue the later merges in its pre-token.
        preempting = starts[np.minimum(left_ranks, right_ranks) < rank]
        if len(preempting):
            left_barriers = self._barriers[self._barriers.searchsorted(starts) - 1]
            ready = preempting.searchsorted(starts) == preempting.searchsorted(
                left_barriers
            )
            starts = starts[ready]
            ends = ends[ready]
            lefts = lefts[ready]
            rights = rights[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            self._queue.push(np.full(len(positions), rank), positions)

        self._tokens[starts], self._after[starts], self._before[rights] = (
            rank,
            rights,
            starts,
        )
        self._tokens[ends] = self._pair_ranks[ends] = self._none
        self._pair_ranks[starts] = right_ranks
        self._pair_ranks[lefts] = left_ranks
        self._queue.push(
            np.concatenate([left_ranks, right_ranks]), np.concatenate([lefts, starts])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs such as 'aaaa'."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(index * np.r_[True, ~overlaps])
        return positions[(index - run_start) % 2 == 0]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into `token_ids`, with no truncation, special tokens or shuffle.

    Null and empty texts yield an empty list, and invalid UTF-8 bytes are treated as U+FFFD. All
    rows and other columns are preserved; an existing `token_ids` column is replaced.
    """

    def encode_texts(texts: pa.Array) -> Columns:
        return [vocabulary.encode(as_texts(texts))]

    return with_computed_columns(
        docs, encode_utf8("text"), "token_ids array<int>", encode_texts
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing one.

    The result is null if the list is null or contains a null or unknown id.
    """

    def decode_ids(ids: pa.Array) -> Columns:
        return [vocabulary.decode(ids)]

    return with_computed_columns(df, col("token_ids"), "decoded binary", decode_ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = vocabulary.encode(as_texts(texts))
        return ids, vocabulary.decode(ids)

    schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(docs, encode_utf8("text"), schema, encode_and_decode)
