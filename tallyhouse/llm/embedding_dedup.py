"""Group near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Each vector is assigned to one home cell and probes the nearest cells. A shuffle by cell co-locates
the candidate pairs, whose cosine similarity is then verified. Links are counted and merged into
groups in the same task, so the list of pairs is never materialized, however large a group is.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nvl, posexplode

from tallyhouse.llm.batches import Columns, to_numpy_arrays, with_computed_columns
from tallyhouse.llm.cell_cores import (
    count_core_links,
    mark_cores,
    plan_non_core_comparisons,
)
from tallyhouse.llm.multi_index import MultiIndex
from tallyhouse.llm.tiles import TILE_SIZE, UnionFind, map_tiles, iter_tile_indices
from tallyhouse.llm.vectors import (
    count_and_dimension,
    directions,
    sample_vectors,
    is_valid_vector,
    to_matrix,
    deduplicate_embeddings,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.sources.storage import Passes, materialize, releasing_shuffles, staged

_CELL_KEY = ("cell", "scope")
_LINK_COUNTS_SCHEMA = "id long, peer long, links long"
_SAMPLE_ROWS_PER_CODEWORD = 8


def _with_probe_cells(
    distinct: DataFrame, index: MultiIndex, dimension: int
) -> DataFrame:
    """Add the `cells` that each vector probes, starting with its home cell."""

    def compute_probes(column: pa.Array) -> Columns:
        probes = index.visits(directions(to_matrix(column, dimension)))
        # Probe only from the lower-numbered cell of a pair, so that each pair is counted once.
        return [[[cell for cell in cells if cell >= cells[0]] for cells in probes]]

    return with_computed_columns(
        distinct, col("vector"), "cells array<long>", compute_probes
    )


def _count_links(
    indexed: DataFrame, dimension: int, min_cosine: float, tile_side: int, waves: int
) -> DataFrame:
    """Return materialized partial counts of `links` per `id`, each with a connected `peer`."""

    def verify_pairs(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        ids, copies, at_home = to_numpy_arrays(batch, "id", "copies", "at_home")
        vectors = directions(to_matrix(batch["vector"], dimension))
        union_find = UnionFind(ids)
        links = np.zeros(len(union_find.ids), np.int64)
        for queries, candidates in iter_tile_indices(batch, bounds):
            rows, columns = np.nonzero(
                vectors[queries] @ vectors[candidates].T >= min_cosine
            )
            pairs = np.stack([queries[rows], candidates[columns]])
            if (
                pairs := pairs[:, ~at_home[pairs[0]] | (ids[pairs[0]] < ids[pairs[1]])]
            ).size:
                np.add.at(
                    links, union_find.nodes[pairs].ravel(), copies[pairs[::-1]].ravel()
                )
                union_find.join(*pairs)
        yield union_find.ids[links > 0], union_find.smallest()[links > 0], links[
            links > 0
        ]

    probes = indexed.select("*", posexplode("cells").alias("place", "cell")).drop(
        "cells"
    )
    entries = probes.withColumn("at_home", col("place") == 0).drop("place")
    marked = mark_cores(entries, _CELL_KEY, dimension, min_cosine, tile_side)
    comparisons = plan_non_core_comparisons(marked)
    tile_links = map_tiles(
        comparisons,
        [*_CELL_KEY, "part"],
        _LINK_COUNTS_SCHEMA,
        verify_pairs,
        tile_side,
        waves,
    )
    return union_by_name(
        [count_core_links(marked, _CELL_KEY), *map(materialize, tile_links)]
    )


def _map_to_representatives(vectors: DataFrame, distinct: DataFrame) -> DataFrame:
    """Map each `vec_id` to its representative `id`, with `copies` set only for exact duplicates."""
    with staged(distinct.filter(col("copies") > 1)) as duplicates:
        members = lookup(
            vectors.withColumnRenamed("id", "vec_id"), duplicates, ["scope", "vector"]
        )
        return materialize(
            members.select("vec_id", nvl("id", "vec_id").alias("id"), "copies")
        )


def group_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    target_recall: float = 0.995,
    cell_rows: int = 64,
    sample_rows: int = 32_768,
    tile_side: int = TILE_SIZE,
    waves: int = 2,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each `vec_id` with its `n_links`, the smallest id in its component as `component_id`,
    and a `kept` flag that is true for that smallest id.

    Two vectors are linked if the cosine similarity of their `embedding` is at least `min_cosine` in
    double precision and, if `within` names a column, they share a non-null value in it. There are
    no false positives. Recall is `target_recall` at the threshold and higher for closer pairs.
    Exact duplicates are searched once and always linked, and dense clusters of near-identical
    vectors are counted without pairwise comparison. All rows are indexed, at about `cell_rows` per
    cell; the codebooks are trained on at most `sample_rows` of them. Cells are compared in `waves`
    passes, which lowers peak disk usage without affecting the result.

    Null, zero and non-finite vectors have no links. Rows with a null id are dropped, and duplicate
    ids keep the greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    scope = col(within).cast("string") if within else lit("")
    vectors = deduplicate_embeddings(embeddings, scope.alias("scope"))
    by_vector = vectors.filter(is_valid_vector() & isnotnull("scope")).groupBy(
        "scope", "vector"
    )
    representatives = by_vector.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    with releasing_shuffles(embeddings.sparkSession), Passes() as scratch:
        distinct = scratch.store(representatives)
        members = _map_to_representatives(vectors, distinct)
        count, max_dimension = count_and_dimension(distinct)
        link_counts = embeddings.sparkSession.createDataFrame([], _LINK_COUNTS_SCHEMA)
        if count:
            dimension = max(max_dimension, 2)
            sample = directions(
                sample_vectors(distinct, count, dimension, sample_rows)[1]
            )
            num_codewords = max(
                min(
                    isqrt(count // cell_rows), len(sample) // _SAMPLE_ROWS_PER_CODEWORD
                ),
                1,
            )
            index = MultiIndex.fit(sample, num_codewords, min_cosine, target_recall)
            indexed = scratch.store(_with_probe_cells(distinct, index, dimension))
            link_counts = _count_links(indexed, dimension, min_cosine, tile_side, waves)

    components = connected_components(
        link_counts.select("id", "peer")
    ).withColumnRenamed("node", "id")
    totals = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
    component_id = coalesce("component", "id")
    return lookup(members, totals.join(components, "id", "left"), ["id"]).select(
        "vec_id",
        (nvl("copies", lit(1)) - 1 + nvl("links", lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )
