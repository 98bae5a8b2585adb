"""Comparison of two table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, least, lit, when

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import repartition_by_row_count


def compare_snapshots(
    first: DataFrame,
    second: DataFrame,
    ignore: Sequence[str] = (),
    cluster_by: str | None = None,
) -> DataFrame:
    """Compare two snapshots as multisets and return one row of difference counts.

    `rows_first` and `rows_second` are the snapshot row counts. `rows_lost` and `rows_gained` count
    rows found only in the first or second snapshot respectively, excluding the `ignore` columns.
    `rows_restamped` counts rows found in both that differ only in the ignored columns.

    Rows are shuffled once. If `cluster_by` is a compared column, rows with the same value in it are
    co-located so that their other shared values compress well.
    """
    compare_columns = [name for name in first.columns if name not in ignore]
    combined = union_by_name(
        [first.withColumn("_was", lit(1)), second.withColumn("_is", lit(1))]
    )
    partition_key = F.hash(lit(0), *compare_columns)
    if cluster_by in compare_columns:
        partition_key = when(isnull(cluster_by), partition_key).otherwise(
            F.hash(cluster_by)
        )
    counts = (
        repartition_by_row_count(combined, combined.count(), partition_key)
        .withColumn("_place", partition_key)
        .groupBy("_place", *first.columns)
        .agg(count("_was").alias("_was"), count("_is").alias("_is"))
        .withColumn("_identical", least("_was", "_is"))
    )
    if compare_columns != first.columns:
        sums = [F.sum(name).alias(name) for name in ("_was", "_is", "_identical")]
        counts = counts.groupBy("_place", *compare_columns).agg(*sums)

    matched_count = least("_was", "_is")
    metrics = {
        "rows_first": col("_was"),
        "rows_second": col("_is"),
        "rows_lost": col("_was") - matched_count,
        "rows_gained": col("_is") - matched_count,
        "rows_restamped": matched_count - col("_identical"),
    }
    return counts.agg(
        *[
            coalesce(F.sum(row_count), lit(0)).alias(name)
            for name, row_count in metrics.items()
        ]
    )
