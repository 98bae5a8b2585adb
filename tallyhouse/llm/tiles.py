"""Pairwise comparison of rows within index cells, using tiling to handle skewed cells."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, to_numpy_arrays, concat_ranges, map_groups
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.storage import materialize

TILE_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 18


def map_tiles(
    entries: DataFrame,
    cell_keys: Sequence[str],
    schema: str,
    compare: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    tile_side: int = TILE_SIZE,
    num_passes: int = 1,
) -> list[DataFrame]:
    """Apply `compare` to tiles that cover each query-candidate pair in a cell exactly once.

    Queries are flagged by `seeks` and candidates by `resides`; an entry may be both. A cell with
    more than `tile_side` of either is split by a hash of `id` into a grid of tiles, which are
    distributed across tasks. `compare` receives the tiles as in `map_groups`.

    Tiles are divided among `num_passes` passes, each with its own shuffle and result. Materializing
    the results sequentially requires only one pass's entries on disk at a time.
    """
    if tile_side < 1 or num_passes < 1:
        raise ValueError("tiles need a side of one row or more, and at least one wave")
    tiled = _assign_tiles(entries, cell_keys, tile_side)
    keys = [*cell_keys, "tile"]
    pass_id = pmod(xxhash64(*keys), lit(num_passes))
    return [
        map_groups(tiled.filter(pass_id == i), keys, schema, compare)
        for i in range(num_passes)
    ]


def _assign_tiles(
    entries: DataFrame, cell_keys: Sequence[str], tile_side: int
) -> DataFrame:
    """Replicate each entry once for every `tile` it belongs to within its cell."""
    bucket_counts = entries.groupBy(*cell_keys).agg(
        ceil(count_if("seeks") / tile_side).alias("seeker_lanes"),
        ceil(count_if("resides") / tile_side).alias("resident_lanes"),
    )
    grid_rows = col("seeker_lanes")
    grid_cols = col("resident_lanes")
    skewed_cells = materialize(bucket_counts.filter((grid_rows > 1) | (grid_cols > 1)))

    def assign(tile: Column, is_query: Column, is_candidate: Column) -> Column:
        return struct(
            tile.alias("tile"), is_query.alias("seeks"), is_candidate.alias("resides")
        )

    def replicate(
        flag_col: str, count: Column, build_assignment: Callable[[Column], Column]
    ) -> Column:
        slots = array_repeat(
            lit(0), when(col(flag_col), count).otherwise(0).cast("int")
        )
        return transform(slots, lambda _, index: build_assignment(index))

    id_hash = xxhash64("id")
    true = lit(True)
    false = lit(False)
    split_tiles = concat(
        replicate(
            "seeks",
            grid_cols,
            lambda index: assign(
                pmod(id_hash, grid_rows) * grid_cols + index, true, false
            ),
        ),
        replicate(
            "resides",
            grid_rows,
            lambda index: assign(
                index * grid_cols + pmod(id_hash, grid_cols), false, true
            ),
        ),
    )
    single_tile = array(assign(lit(0).cast("long"), col("seeks"), col("resides")))
    assignments = inline(when(grid_rows.isNull(), single_tile).otherwise(split_tiles))
    return lookup(entries, skewed_cells, cell_keys).select(
        *entries.drop("seeks", "resides").columns, assignments
    )


def iter_tile_indices(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query and candidate row indices for each tile that has both."""
    queries, candidates = map(
        np.flatnonzero, to_numpy_arrays(batch, "seeks", "resides")
    )
    spans = (
        pairwise(np.searchsorted(indices, bounds).tolist())
        for indices in (queries, candidates)
    )
    for (query_start, query_end), (candidate_start, candidate_end) in zip(
        *spans, strict=True
    ):
        if query_start < query_end and candidate_start < candidate_end:
            yield queries[query_start:query_end], candidates[
                candidate_start:candidate_end
            ]


def iter_tile_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of all query-candidate pairs within each tile, in bounded batches.

    Best suited to cheap comparisons across many small tiles.
    """
    queries, candidates = map(
        np.flatnonzero, to_numpy_arrays(batch, "seeks", "resides")
    )
    offsets = np.searchsorted(candidates, bounds)
    tiles = np.searchsorted(bounds, queries, "right") - 1
    counts = np.diff(offsets)[tiles]
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
    for chunk in np.split(np.arange(len(queries)), split_points):
        candidate_indices = np.repeat(
            offsets[tiles[chunk]], counts[chunk]
        ) + concat_ranges(counts[chunk])
        yield np.repeat(queries[chunk], counts[chunk]), candidates[candidate_indices]


class UnionFind:
    """Union-find over the rows of a batch, so that a task emits at most one edge per id."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self.ids))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components containing the ids of each pair of rows."""
        edges = self._roots[self.nodes[np.stack([left_rows, right_rows])]]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(self._roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                ancestors := self._roots[self._roots], self._roots
            ):
                self._roots = ancestors
            edges = self._roots[edges]

    def smallest(self) -> np.ndarray:
        """Return the smallest id in the same component for each entry in `ids`."""
        return self.ids[self._roots]
