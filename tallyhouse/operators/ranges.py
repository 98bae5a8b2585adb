"""Batched range-sum queries that avoid joining each request to its matching rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup, union_by_name


def expand_to_requested_scopes(
    points: DataFrame,
    requests: DataFrame,
    fine_key: str,
    coarse_key: str,
    measures: Sequence[str],
) -> DataFrame:
    """Replicate the points, possibly pre-aggregated, for each requested scope that covers them.

    A scope filters on the high-cardinality `fine_key`, the low-cardinality `coarse_key`, both or
    neither; null is a wildcard. The result may include scopes that were not requested.

    Scopes without a fine key are derived from sums by coarse key and position. For the others, the
    points are joined once to the requested fine keys. Each fine key has a 64-bit mask of the coarse
    keys requested with it, which filters out most other combinations without a second join.
    """
    coarse_scopes = explode(array_distinct(array(coarse_key, lit(None))))
    coarse_df = points.groupBy(coarse_key, "position").agg(
        *[F.sum(m).alias(m) for m in measures]
    )

    bit = expr(f"shiftleft(1L, pmod(hash({coarse_key}), 64))")
    masks = requests.groupBy(fine_key).agg(bit_or(bit).alias("_asked"))
    fine_df = lookup(points, masks, [fine_key], "inner").withColumn(
        coarse_key, coarse_scopes
    )
    fine_df = fine_df.filter(col("_asked").bitwiseAND(bit) != 0).drop("_asked")
    return union_by_name([fine_df, coarse_df.withColumn(coarse_key, coarse_scopes)])


def with_range_sums(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add the sum of each measure over the points in each range, or 0 if there are none.

    A point belongs to a range if their keys match (null-safe) and `after` < `position` <=
    `through`. A range that ends before it starts is empty.

    Each sum is the difference of two running totals, so the cost grows with ranges plus points
    rather than with their product. Both inputs are first aggregated to one row per key and
    position: with days as positions, even a heavily skewed key has at most one row per day.
    """
    bounds = ranges.select(*keys, explode(array("after", "through")).alias("position"))
    running_window = Window.partitionBy(*keys).orderBy("position")
    running_totals = struct(
        *[F.sum(name).over(running_window).alias(name) for name in measures]
    )
    totals = (
        union_by_name([points, bounds.withColumn("_is_bound", lit(True))])
        .groupBy(*keys, "position")
        .agg(
            bool_or("_is_bound").alias("_is_bound"),
            *[F.sum(m).alias(m) for m in measures],
        )
        .withColumn("_total", running_totals)
        .filter("_is_bound")
    )

    result = ranges
    for bound in ("after", "through"):
        bound_totals = totals.select(
            *keys, col("position").alias(bound), col("_total").alias(f"_{bound}")
        )
        result = lookup(result, bound_totals, [*keys, bound], nulls_match=True)

    def sum_over_range(name: str):
        upper, lower = (
            coalesce(col(end)[name], lit(0)) for end in ("_through", "_after")
        )
        return when(col("after") < col("through"), upper - lower).otherwise(0)

    return result.withColumns({m: sum_over_range(m) for m in measures}).drop(
        "_after", "_through"
    )
