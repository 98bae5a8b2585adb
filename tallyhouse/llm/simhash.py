"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the set-bit counts of its segments. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The range join uses staggered grids. Each axis has a boundary between adjacent values, so two points
within distance d are separated by at most d boundaries. Boundaries are partitioned into classes,
with one grid for each way to remove d classes. Every pair in range therefore shares a cell in some
grid. Candidate pairs in a cell are filtered by Manhattan distance, then by Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    Columns,
    to_numpy_arrays,
    unique_column_name,
    encode_utf8,
    with_computed_columns,
)
from tallyhouse.llm.tiles import TILE_SIZE, UnionFind, map_tiles, iter_tile_pairs
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.storage import materialize, releasing_shuffles, staged

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
# Approximate cost of shuffling one entry, measured in comparisons within a cell.
_ENTRY_COST = 50
_MAX_GRIDS = 128
# Larger corpora need more grids. Joining them in batches keeps disk usage per document constant.
_GRID_BATCH_SIZE = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a `fingerprint` column computed over the full `text`, treating null as empty."""

    def fingerprint_texts(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, encode_utf8("text"), "fingerprint long", fingerprint_texts
    )


def embed(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode each segment's set-bit count in unary at that segment's bit offset.

    Each output bit indicates which side of a grid boundary the point is on, so the Manhattan
    distance between two points equals the Hamming distance between their encodings.
    """
    bits = fingerprints.view(np.uint64)
    segment_mask = np.uint64(2**segment_bits - 1)
    points = np.zeros_like(bits)
    for shift in np.arange(0, 64, segment_bits, dtype=np.uint64):
        counts = np.bitwise_count(bits >> shift & segment_mask)
        points |= segment_mask >> (segment_bits - counts) << shift
    return points


def build_grid_masks(
    point_count: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return a signed bit mask of cell boundaries for each grid.

    More boundary classes produce more grids with finer cells. The class count minimizes the
    estimated cost for `point_count` points and does not affect which pairs are found. Each grid
    keeps at least two classes when `_MAX_GRIDS` allows, so the grid count grows gradually with
    corpus size.
    """
    cumulative_counts = np.cumsum(
        [comb(segment_bits, count) for count in range(segment_bits)], dtype=float
    )
    cdf = cumulative_counts / 2**segment_bits
    collision_probability = prod(cdf**2 + (1 - cdf) ** 2) ** (64 / segment_bits)

    def estimate_cost(num_classes: int) -> float:
        expected_cell_size = point_count * collision_probability ** (
            1 - max_distance / num_classes
        )
        return comb(num_classes, max_distance) * (_ENTRY_COST + expected_cell_size)

    class_counts = range(max_distance + 2, max_distance + 9)
    feasible_counts = [
        count for count in class_counts if comb(count, max_distance) <= _MAX_GRIDS
    ]
    num_classes = min(feasible_counts, key=estimate_cost, default=max_distance + 1)
    axes, levels = np.divmod(np.arange(64), segment_bits)
    bits = np.int64(1) << np.arange(64)
    return [
        int(bits[~np.isin((axes + levels) % num_classes, removed)].sum())
        for removed in combinations(range(num_classes), max_distance)
    ]


def _find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, segment_bits: int, tile_side: int
) -> DataFrame:
    """Return enough edges between `id`s to connect all distinct fingerprints within `max_distance`."""

    def embed_fingerprints(fingerprints: pa.Array) -> Columns:
        return [embed(fingerprints.to_numpy(), segment_bits).view(np.int64)]

    def verify_candidates(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        ids, fingerprints = to_numpy_arrays(batch, "id", "fingerprint")
        points = embed(fingerprints, segment_bits)
        union_find = UnionFind(ids)
        for left, right in iter_tile_pairs(batch, bounds):
            for codes in (points, fingerprints.view(np.uint64)):
                in_range = np.bitwise_count(codes[left] ^ codes[right]) <= max_distance
                left, right = left[in_range], right[in_range]
            union_find.join(left, right)
        is_non_root = union_find.smallest() != union_find.ids
        yield union_find.ids[is_non_root], union_find.smallest()[is_non_root]

    def find_edges(masks: list[int]) -> DataFrame:
        cells = array(*[col("point").bitwiseAND(mask) for mask in masks])
        points = with_computed_columns(
            distinct_df, col("fingerprint"), "point long", embed_fingerprints
        )
        entries = points.select(
            "id", "fingerprint", posexplode(cells).alias("grid", "cell")
        )
        entries = entries.withColumns({"seeks": lit(True), "resides": lit(True)})
        (edges,) = map_tiles(
            entries,
            ["cell", "grid"],
            "id long, peer long",
            verify_candidates,
            tile_side,
        )
        return materialize(edges)

    grid_masks = build_grid_masks(distinct_df.count(), max_distance, segment_bits)
    starts = range(0, len(grid_masks), _GRID_BATCH_SIZE)
    with releasing_shuffles(distinct_df.sparkSession):
        return union_by_name(
            find_edges(grid_masks[start : start + _GRID_BATCH_SIZE]) for start in starts
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Documents match if their fingerprints differ in at most `max_distance` bits, and groups are the
    connected components of those matches. No match is missed. Fingerprints are deduplicated before
    the search, so exact duplicates are cheap. `segment_bits` and `tile_side` affect only
    performance; short segments give the tightest distance bound.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate input rows each
    produce an output row. Rows with the same id are treated as one document, merging their groups.
    Rows with a null id match nothing and have a null `component_id`. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64 or 64 % segment_bits:
        raise ValueError(
            "shingles need a word, distances lie below 64, and segments divide 64"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    representatives = (
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
    )
    with staged(representatives) as distinct_df:
        members = materialize(lookup(fingerprints, distinct_df, ["fingerprint"]))
        edges = _find_near_duplicate_edges(
            distinct_df, max_distance, segment_bits, tile_side
        )
        components = connected_components(edges.union(_build_shared_id_edges(members)))
    grouped = lookup(members, components.withColumnRenamed("node", "id"), ["id"])
    component_id = when(isnotnull("doc_id"), coalesce("component", "id"))
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def _build_shared_id_edges(members: DataFrame) -> DataFrame:
    """Build edges from each id with multiple fingerprints to their representative ids."""
    id_conflicts = members.groupBy("doc_id").agg(
        (F.min("id") < F.max("id")).alias("differs")
    )
    return lookup(members, id_conflicts.filter("differs"), ["doc_id"], "semi").select(
        "doc_id", "id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows have that id, keep the one whose text sorts first. Rows with a null id are all kept.
    """
    join_key = unique_column_name(docs, "id")
    row_col = unique_column_name(docs, "row")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    decisions = groups.groupBy(col("doc_id").alias(join_key)).agg(
        F.count("*").alias("rows"),
        F.max(col("doc_id") == col("component_id")).alias("stays"),
    )
    # Most documents need no deduplication, so filtering them out keeps this side of the joins small.
    decisions = materialize(decisions.filter(~col("stays") | (col("rows") > 1)))
    keyed = docs.withColumn(join_key, col("doc_id").cast("long"))
    unaffected_docs = lookup(
        keyed, decisions.select(join_key), [join_key], "anti"
    ).drop(join_key)

    duplicate_ids = decisions.filter("stays").select(join_key)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    candidates = lookup(keyed, duplicate_ids, [join_key], "semi").select(
        join_key, "text", struct("*").alias(row_col)
    )
    deduplicated = top_n_per_group(
        candidates, [join_key], [col("text"), col(row_col).cast("string")], 1
    )
    return unaffected_docs.union(deduplicated.select(f"{row_col}.*").drop(join_key))
