"""Vectorised hashing of short byte strings, over texts batched into cache-sized buffers."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PIECE_BYTES = 1 << 17

# Odd multipliers with well-mixed bits: 2^64 over the golden ratio, and one from SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


class ChunkBatch(NamedTuple):
    """Chunk i is `data[bounds[i]:bounds[i + 1]]`, from byte `offsets[i]` of text `rows[i]`."""

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def iter_chunk_batches(
    texts: Iterable[bytes], overlap: int = 0, margin: bytes = b""
) -> Iterator[ChunkBatch]:
    """Batch short texts and split long ones, so working memory is independent of text length.

    Consecutive chunks of a text share `overlap` bytes, and a text no longer than that yields no
    chunks. Each chunk is padded with `margin` on both sides.
    """
    pending, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text) - overlap, PIECE_BYTES):
            chunk = margin + text[offset : offset + PIECE_BYTES + overlap] + margin
            pending.append((chunk, row, offset))
            size += len(chunk)
            if size >= PIECE_BYTES:
                yield _concat_chunks(pending)
                pending, size = [], 0
    if pending:
        yield _concat_chunks(pending)


def _concat_chunks(pending: list[tuple[bytes, int, int]]) -> ChunkBatch:
    chunks, rows, offsets = zip(*pending, strict=True)
    data = np.frombuffer(b"".join(chunks), np.uint8)
    return ChunkBatch(
        data, np.cumsum([0, *map(len, chunks)]), np.array(rows), np.array(offsets)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit bijection whose high output bits depend on all input bits."""
    return (values ^ (values >> np.uint64(31))) * np.uint64(_MIX_MULTIPLIER)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to an index into a table of 2^bits buckets."""
    return (mix_bits(hashes) >> np.uint64(64 - bits)).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice):
    """Compute a 64-bit polynomial hash of each `data[start:end]`, in constant time per span."""
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data + powers, out=prefix_sums[1:])
    return mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
