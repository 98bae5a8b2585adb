"""Connected components and shortest-path distances, computed with iterative joins.

Adjacency lists are never collected, so a high-degree node may hold any share of the edges.
Each iteration is checkpointed to shared scratch space, so losing an executor costs at most one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.sources.storage import Passes, ScratchFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`.

    The minimum node itself and isolated nodes are omitted. Uses the alternating large-star and
    small-star algorithm of Kiveris et al. (SoCC 2014), which shortens a path by a constant factor
    per iteration rather than by one edge.
    """
    endpoints, checkpoints = edges.columns, Passes()
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("peer")
    )
    graph = checkpoints.store(graph.filter(col("node") != col("peer")).distinct())
    while not _is_star_forest(graph):
        graph = checkpoints.store(_small_star(_large_star(graph)))
    return graph.withColumnRenamed("peer", "component")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("peer").alias("node"), col("node").alias("peer"))


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint (`peer`) with its own smallest peer, if it has one."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "peer")
    new_peer = coalesce("smallest", "peer").alias("peer")
    return lookup(edges, min_neighbors, ["peer"]).select("node", new_peer)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the minimum among them."""
    endpoints = explode(array("node", "peer")).alias("node")
    new_edges = lookup(edges, _get_min_neighbors(edges), ["node"], "inner")
    new_edges = new_edges.select(endpoints, col("smallest").alias("peer"))
    return new_edges.filter(col("node") != col("peer")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    degrees = (
        union_by_name([edges, _reverse_edges(edges)])
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("peer").alias("smallest"))
    )
    return degrees.filter(
        (col("smallest") < col("node")) & (col("links") > 1)
    ).isEmpty()


def compute_bipartite_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search on a bipartite graph whose edges have one column per side.

    `start_nodes` has one of the two columns. Returns the `side` (a column name), the `node` and the
    minimum number of `hops` for every reachable node, with no depth limit. Traversed edges are
    dropped, so later iterations read only the unexplored part of the graph.
    """
    spark = edges.sparkSession
    (start_col,) = start_nodes.columns
    sides = (start_col, *edges.drop(start_col).columns)
    levels_uri = ScratchFolder(spark, "levels").uri

    frontier = start_nodes.toDF("node").distinct()
    schema, checkpoints = frontier.schema, Passes()
    for hops in count():
        frontier.write.parquet(f"{levels_uri}/hops={hops}")
        frontier = spark.read.schema(schema).parquet(f"{levels_uri}/hops={hops}")
        if frontier.isEmpty():
            break
        src_col = sides[hops % 2]
        dst_col = sides[1 - hops % 2]
        sources = frontier.select(
            col("node").alias(src_col), lit(True).alias("followed")
        )
        marked_edges = checkpoints.store(lookup(edges, sources, [src_col]))
        # Nodes from earlier levels have no edges left, so every node reached here is unvisited.
        frontier = (
            marked_edges.filter("followed").select(dst_col).distinct().toDF("node")
        )
        edges = marked_edges.filter(isnull("followed")).drop("followed")
    checkpoints.discard()

    side = when(col("hops") % 2 == 0, sides[0]).otherwise(sides[1])
    return (
        spark.read.schema(schema)
        .parquet(levels_uri)
        .select(side.alias("side"), "node", "hops")
    )
