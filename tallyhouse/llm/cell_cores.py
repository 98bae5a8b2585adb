"""Count links in dense clusters of near-identical vectors without pairwise comparison.

The core of an oversized cell is the set of vectors within half the threshold angle of its centre.
By the triangle inequality on the sphere, any two of them are linked, so an aggregation gives their
exact link counts. The cost of a core is therefore linear in its size rather than quadratic.

An entry assigns a `vector`, with its `id` and `copies`, to a cell. It is a home entry (`at_home`)
in the vector's own cell, and a probe entry in any other cell that the vector searches.
"""

from collections.abc import Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import Columns, with_computed_columns
from tallyhouse.llm.vectors import directions, to_matrix
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.storage import materialize, staged

# The choice of centre does not affect the links; a better one only saves more comparisons.
_CENTRE_SAMPLE_ROWS = 63
_ROUNDING_TOLERANCE = 1e-9
# Squaring norms outside this range may overflow or underflow, so cores exclude such vectors.
_SAFE_NORM_RANGE = (1e-100, 1e100)


def _compute_centres(
    entries: DataFrame, cell_key: Sequence[str], dimension: int, crowd: int
) -> DataFrame:
    """Estimate the median direction of each cell with over `crowd` home entries from a sample."""

    def compute_medians(samples: pa.Array) -> Columns:
        normalized = (
            directions(to_matrix(sample.values, dimension)) for sample in samples
        )
        return [[np.median(vectors, axis=0) for vectors in normalized]]

    home_entries = entries.filter("at_home")
    cell_sizes = home_entries.groupBy(*cell_key).count()
    with staged(cell_sizes.filter(col("count") > crowd)) as oversized_cells:
        candidates = lookup(home_entries, oversized_cells, cell_key, "semi")
        sampled = top_n_per_group(
            candidates, cell_key, [xxhash64("id")], _CENTRE_SAMPLE_ROWS
        )
        samples = sampled.groupBy(*cell_key).agg(collect_list("vector").alias("sample"))
        centres = with_computed_columns(
            samples, col("sample"), "centre array<double>", compute_medians
        )
        return materialize(centres.drop("sample"))


def _dot(left_col: str, right_col: str) -> Column:
    zero = lit(0.0)
    products = zip_with(
        left_col, right_col, lambda x, y: nvl(x.cast("double") * y, zero)
    )
    return aggregate(products, zero, lambda total, product: total + product)


def mark_cores(
    entries: DataFrame,
    cell_key: Sequence[str],
    dimension: int,
    min_cosine: float,
    crowd: int,
) -> DataFrame:
    """Add an `in_core` flag, which is null in cells with at most `crowd` home entries."""
    threshold = sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    norms = F.sqrt(_dot("vector", "vector") * _dot("centre", "centre"))
    is_close = (_dot("vector", "centre") >= threshold * norms) & norms.between(
        *_SAFE_NORM_RANGE
    )
    joined = lookup(
        entries, _compute_centres(entries, cell_key, dimension, crowd), cell_key
    )
    return joined.withColumn("in_core", when(isnotnull("centre"), is_close)).drop(
        "centre"
    )


def count_core_links(entries: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Count each `id`'s `links` within a core and materialize the result.

    `peer` is the smallest id among the core's home entries. Pairs of probe entries are skipped,
    since they are handled in the home cell of one of the two vectors.
    """
    at_home = col("at_home")
    copies = col("copies")
    with staged(entries.filter("in_core").drop("vector")) as members:
        totals = members.groupBy(*cell_key).agg(
            F.sum(copies).alias("everyone"),
            F.sum(when(at_home, copies)).alias("residents"),
            F.min(when(at_home, col("id"))).alias("peer"),
        )
        links = when(at_home, col("everyone") - copies).otherwise(col("residents"))
        link_counts = lookup(members, totals, cell_key).select(
            "id", "peer", links.alias("links")
        )
        return materialize(link_counts.filter(col("links") > 0))


def plan_non_core_comparisons(entries: DataFrame) -> DataFrame:
    """Flag the queries (`seeks`) and candidates (`resides`) in each `part` of a cell.

    The two parts cover all pairs not entirely within the core: "rim" compares every entry with the
    non-core home entries, and "core" compares non-core entries with the core's home entries.
    """
    inside, outside = (col("in_core").eqNullSafe(value) for value in (True, False))

    def build_role(part: str, is_query: Column, is_eligible: Column) -> Column:
        is_candidate = col("at_home") & is_eligible
        return struct(
            lit(part).alias("part"),
            is_query.alias("seeks"),
            is_candidate.alias("resides"),
        )

    roles = array(
        build_role("rim", lit(True), ~inside), build_role("core", outside, inside)
    )
    return entries.select("*", inline(roles)).filter("seeks OR resides").drop("in_core")
