"""Top-N, running totals and quantile scores that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.sources.storage import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int | Column
) -> DataFrame:
    """Return the first `limit` rows per group, ranked from 1 in `place`. Null keys form a group.

    Spark applies the limit in each task before the shuffle, so a skewed group contributes only a
    few rows per task. This holds for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_num).filter(col("place") <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Add a running total and a grand total for each non-null measure column.

    The new columns are `running_NAME` and `total_NAME`; `order_by` must have no ties. Rows are
    range-partitioned, summed within each partition and offset by the total of the preceding
    partitions. The partitions are materialized first because Spark resamples their bounds on
    every evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # One row per partition, so both this window and the broadcast are bounded by the task count.
    by_range = Window.orderBy("_range")
    preceding_window = by_range.rowsBetween(Window.unboundedPreceding, -1)
    full_window = by_range.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "_range",
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_cols)
        .drop("_range")
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], bins: int
) -> DataFrame:
    """Add an exact quantile score from 1 to `bins` for each non-null numeric metric.

    The score is 1 + floor(bins * w / n), where w of the n rows have a strictly lower value, so
    ties get the same score. A row scores above k if its value exceeds the one at rank
    ceil(k * n / bins). Only these boundary values are collected to the driver, and the input rows
    themselves are never shuffled.
    """
    values = posexplode(array(*metrics.values())).alias("merit", "value")
    histogram = (
        df.select(values).groupBy("merit", "value").agg(count("*").alias("rows"))
    )
    cumulative = with_running_totals(histogram, [asc("merit"), asc("value")], ["rows"])

    num_rows = expr(f"total_rows div {len(metrics)}")
    rank = col("running_rows") - col("merit") * num_rows
    cutoffs = [
        F.min(when(rank * bins >= num_rows * k, col("value"))) for k in range(1, bins)
    ]
    boundaries = dict(cumulative.groupBy("merit").agg(array(*cutoffs)).collect())

    def score(index: int, metric: Column) -> Column:
        return sum(
            ((metric > bound).cast("int") for bound in boundaries.get(index, [])),
            lit(1),
        )

    return df.withColumns(
        {name: score(index, metrics[name]) for index, name in enumerate(metrics)}
    )
