"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Every vector is assigned to one bucket per hash table, and each query probes several per table.
Vectors and queries are shuffled by bucket, and the candidates are reranked by exact distance. The
number of probes is tuned by measuring the recall of a bounded query sample against brute force.

Each probe adds a copy of the query to the shuffle, and with a fixed bucket size a larger table
needs more probes. The bucket size is therefore increased until the queries shuffle no more data
than the index does. The trade-off is more comparisons, which are cheap matrix products.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    dense_rank,
    explode,
    lit,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    to_numpy_arrays,
    map_batches,
    with_computed_columns,
)
from tallyhouse.llm.cross_polytope import CrossPolytopeHash, GroundTruth, tune_hash
from tallyhouse.llm.tiles import TILE_SIZE, map_tiles, iter_tile_indices
from tallyhouse.llm.vectors import (
    count_and_dimension,
    sample_vectors,
    is_valid_vector,
    to_matrix,
    deduplicate_embeddings,
    squared_distances,
)
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.storage import Passes, materialize, releasing_shuffles, staged

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PROBES_PER_BATCH = 1 << 17
_DISTANCES_PER_BATCH = 1 << 20

# An array of ids and the matrix of their vectors, one row per id.
Block = tuple[np.ndarray, np.ndarray]


def _split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _find_candidates(queries: Block, points: Block, k: int) -> Columns:
    """Return each query's k nearest points, excluding itself, plus ties within rounding error."""
    (query_ids, query_vectors), (ids, vectors) = queries, points
    is_other = query_ids[:, None] != ids
    approx_sq_distances = np.where(
        is_other, squared_distances(query_vectors, vectors), np.inf
    )
    kth = min(k, len(ids)) - 1
    threshold = np.partition(approx_sq_distances, kth, axis=1)[:, kth]
    threshold += 1e-9 * (np.abs(threshold) + (query_vectors**2).sum(axis=1))
    rows, columns = np.nonzero(is_other & ~(approx_sq_distances > threshold[:, None]))
    batches = _split_into_batches(np.arange(len(rows)), 4096)
    distances = [
        np.linalg.norm(query_vectors[rows[idx]] - vectors[columns[idx]], axis=1)
        for idx in batches
    ]
    return query_ids[rows], ids[columns], np.concatenate(distances)


def _select_top_k(hits: list[Columns], k: int) -> Iterator[Columns]:
    """Deduplicate the hits and yield the k nearest for each query."""
    if not hits:
        return
    query_ids, ids, scores = map(np.concatenate, zip(*hits, strict=True))
    order = np.lexsort((ids, scores, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    yield query_ids[order], ids[order], scores[order]


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep each query's top k hits. Duplicates share a dense rank, which avoids an extra shuffle."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _compute_ground_truth(points: DataFrame, queries: Block, k: int) -> GroundTruth:
    """Compute the exact k nearest neighbours of each query by brute force."""
    query_ids, query_vectors = queries

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = to_matrix(batch["vector"], query_vectors.shape[1])
        return _select_top_k(
            [_find_candidates(queries, (batch["id"].to_numpy(), vectors), k)], k
        )

    top_k = _rank_hits(
        map_batches(points, _HITS_SCHEMA, search_batch), k
    ).withColumnRenamed("vec_id", "id")
    # Safe to broadcast and collect: at most k rows per query in the bounded sample.
    pairs = points.join(broadcast(top_k), "id").select("query_id", "vector").toArrow()
    id_order = np.argsort(query_ids)
    rows = id_order[np.searchsorted(query_ids[id_order], pairs["query_id"].to_numpy())]
    return GroundTruth(
        query_vectors,
        rows,
        to_matrix(pairs["vector"].combine_chunks(), query_vectors.shape[1]),
    )


def _hash_bit_range(count: int, min_rows: int, max_rows: int) -> range:
    """Return the hash bit counts that give roughly `min_rows` to `max_rows` rows per bucket."""
    min_bits, max_bits = (
        max((count // rows).bit_length() - 1, 1) for rows in (max_rows, min_rows)
    )
    return range(min(min_bits, max_bits), max_bits + 1)


def _with_hash_buckets(
    df: DataFrame, lsh: CrossPolytopeHash, dimension: int, probes: int
) -> DataFrame:
    """Add a `buckets` column with each vector's first `probes` buckets in every hash table."""

    def hash_vectors(column: pa.Array) -> Columns:
        buckets = []
        batch_size = max(min(_PROBES_PER_BATCH // probes, 1024), 1)
        for start in range(0, len(column), batch_size):
            vectors = to_matrix(column.slice(start, batch_size), dimension)
            buckets_by_table = [
                lsh.probes(vectors, table, probes) + table * lsh.buckets
                for table in range(lsh.tables)
            ]
            buckets.extend(np.hstack(buckets_by_table))
        return [buckets]

    return with_computed_columns(df, col("vector"), "buckets array<long>", hash_vectors)


def _explode_buckets(hashed: DataFrame, seeks: bool) -> DataFrame:
    role_flags = [lit(seeks).alias("seeks"), lit(not seeks).alias("resides")]
    return hashed.select(
        "id", "vector", explode("buckets").alias("bucket"), *role_flags
    )


def _search_buckets(
    index: DataFrame,
    queries: DataFrame,
    dimension: int,
    k: int,
    tile_size: int,
    waves: int,
) -> DataFrame:
    """Find and materialize each query's k nearest vectors among those sharing a bucket with it."""

    def rerank(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        (ids,), vectors = to_numpy_arrays(batch, "id"), to_matrix(
            batch["vector"], dimension
        )
        hits = [
            _find_candidates(
                (ids[query_idx], vectors[query_idx]),
                (ids[point_idx], vectors[point_idx]),
                k,
            )
            for tile_query_idx, point_idx in iter_tile_indices(batch, bounds)
            for query_idx in _split_into_batches(
                tile_query_idx, max(_DISTANCES_PER_BATCH // len(point_idx), 1)
            )
        ]
        return _select_top_k(hits, k)

    entries = _explode_buckets(index, seeks=False).union(
        _explode_buckets(queries, seeks=True)
    )
    first_hits, *remaining_hits = map_tiles(
        entries, ["bucket"], _HITS_SCHEMA, rerank, tile_size, waves
    )
    passes = Passes()
    top_k = passes.store(_rank_hits(first_hits, k))
    for hits in remaining_hits:
        top_k = passes.store(_rank_hits(union_by_name([top_k, hits]), k))
    return top_k


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    tables: int = 8,
    bucket_rows: int = 64,
    sample_rows: int = 256,
    tile_side: int = TILE_SIZE,
    waves: int = 4,
    max_bucket_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the Euclidean
    distance in double precision, and ties go to the smaller id. A query never matches its own id.
    Queries with fewer than k hits are retried with more probes until every bucket is searched.

    All rows are indexed in `tables` hash tables of about `bucket_rows` rows per bucket, or up to
    about `max_bucket_rows` if that reduces shuffling. At most `sample_rows` rows are used to centre
    the hash, and as many queries to tune it to `target_recall`. Buckets are searched in `waves`
    passes, each shuffling about `tables / waves` copies of the vectors; results are unaffected.

    Null, zero and non-finite vectors are ignored, as are rows with a null id. Duplicate ids keep
    the greatest vector. Shorter vectors are zero-padded.
    """
    valid_df = deduplicate_embeddings(embeddings).filter(is_valid_vector())
    # Only the first k identical vectors (k + 1 counting the query itself) can appear in a result.
    candidates = top_n_per_group(
        valid_df, [xxhash64("vector"), "vector"], [asc("id")], k + 1
    )
    with (
        releasing_shuffles(embeddings.sparkSession),
        staged(deduplicate_embeddings(queries).filter(is_valid_vector())) as pending,
        Passes() as scratch,
    ):
        points = scratch.store(candidates.drop("place"))
        (count, query_count), dimensions = zip(
            *map(count_and_dimension, (points, pending))
        )
        if not count or not query_count:
            return embeddings.sparkSession.createDataFrame([], _RANKED_SCHEMA)
        dimension = max(dimensions)
        _, sample = sample_vectors(points, count, dimension, sample_rows)
        ground_truth = _compute_ground_truth(
            points, sample_vectors(pending, query_count, dimension, sample_rows), k
        )
        bit_range = _hash_bit_range(count, bucket_rows, max_bucket_rows)
        probe_budget = count // query_count
        lsh, probes = tune_hash(
            sample, ground_truth, tables, bit_range, target_recall, probe_budget
        )
        _log.info("probing %d of %d buckets in each table", probes, lsh.buckets)
        # Only oversized buckets are split into tiles, since tiling replicates their entries.
        tile_size = max(tile_side, 2 * count // lsh.buckets)

        index = scratch.store(_with_hash_buckets(points, lsh, dimension, 1))
        results = []
        while True:
            with staged(
                _with_hash_buckets(pending, lsh, dimension, probes)
            ) as hashed_queries:
                hits = _search_buckets(
                    index, hashed_queries, dimension, k, tile_size, waves
                )
            completed_ids = hits.filter(col("rank") == k).select("query_id")
            query_count -= completed_ids.count()
            if not query_count or probes >= lsh.buckets:
                return union_by_name([*results, hits])
            results.append(lookup(hits, completed_ids, ["query_id"], "semi"))
            pending = lookup(pending, completed_ids.toDF("id"), ["id"], "anti")
            probes = min(4 * probes, lsh.buckets)
