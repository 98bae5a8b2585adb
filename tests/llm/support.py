"""Synthetic texts and vectors, and reference implementations of the operators."""

import random
import re
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tests.support import collect_records

DOCS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=5)) for _ in range(n_words)
    )


def by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    records = collect_records(rows)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def find_connected_components(ids: list[int], adjacency: np.ndarray) -> dict[int, int]:
    """Label the components of a dense adjacency matrix by propagating the minimum ID."""
    labels = np.array(ids)
    while (
        labels != (updated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = updated
    return dict(zip(ids, labels.tolist(), strict=True))


def compute_reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def compute_reference_clusters(
    texts: dict[int, str | None], max_distance: int = 4
) -> dict[int, int]:
    hashes = np.array(
        [compute_reference_simhash(text) for text in texts.values()], np.uint64
    )
    return find_connected_components(
        list(texts), np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    )


def compute_reference_repeats(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's repeated spans and remaining bytes, tracking every window seen."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        remaining = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        results[doc_id] = spans, remaining
    return results


def group_rows(rows: list[dict], key: str, order_by: str) -> dict:
    """Group rows by `key`, sorting each group by `order_by`."""
    sorted_rows = sorted(rows, key=lambda row: (row[key], row[order_by]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[key])
    }
