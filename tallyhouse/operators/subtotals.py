"""Subtotals at several levels with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, when

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import repartition_by_row_count


def subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return one row per group of each named level, with additive totals and exact distinct counts.

    `levels` maps each level to its grouping columns; other grouping columns are null in its rows.
    `sums` are additive aggregates, such as sum and count. `distinct` names the columns whose
    distinct non-null values are counted.

    Grouping sets would shuffle every row once per level and distinct column. Instead, rows are
    pre-aggregated to the finest grain per counted value, which leaves few rows even for a skewed
    value, and then repartitioned by that value. All levels roll up from there without another
    large shuffle. Pre-aggregation may not reduce the row count, so the input is counted first to
    size the partitions. Each distinct column is scanned separately, so no task holds more than one
    copy of a row.
    """
    grain = list(dict.fromkeys(name for columns in levels.values() for name in columns))
    distinct_cols = [f"_counted_{name}" for name in distinct]
    totals = [total.alias(name) for name, total in sums.items()]
    if distinct_cols:
        num_rows = df.count() * len(distinct_cols)
        copy_index = F.col("_copy")
        # Only the first copy is summed, so the others omit the measure columns.
        copies = union_by_name(
            df.select(
                *(grain if i else ["*"]),
                lit(i).alias("_copy"),
                F.col(name).alias(alias),
            )
            for i, (name, alias) in enumerate(zip(distinct.values(), distinct_cols))
        )
        base_df = (
            repartition_by_row_count(copies, num_rows, *grain, *distinct_cols)
            .groupBy(copy_index, *grain, *distinct_cols)
            .agg(*totals)
        )
        first_copy_sums = {name: when(copy_index == 0, F.col(name)) for name in sums}
        base_df = repartition_by_row_count(
            base_df.withColumns(first_copy_sums), num_rows * len(levels), *distinct_cols
        )
    else:
        base_df = df.groupBy(*grain).agg(*totals)

    def null_unless_grouped(name: str) -> Column:
        matching_levels = [
            level for level, columns in levels.items() if name in columns
        ]
        return when(F.col("level_name").isin(matching_levels), F.col(name))

    rollups = [
        F.sum(name).cast(base_df.schema[name].dataType).alias(name) for name in sums
    ]
    return (
        base_df.withColumn("level_name", explode(lit(list(levels))))
        .withColumns({name: null_unless_grouped(name) for name in grain})
        .groupBy("level_name", *grain, *distinct_cols)
        .agg(*rollups)
        .groupBy("level_name", *grain)
        .agg(
            *rollups,
            *[count(col).alias(name) for name, col in zip(distinct, distinct_cols)],
        )
    )
