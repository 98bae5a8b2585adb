"""Generic table profiling: row counts, null counts, key checks and previews."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.measures import ratio
from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import LINE_KEY
from tallyhouse.session import repartition_by_row_count


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results with a leading table_name column."""
    return union_by_name(
        profile_fn(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def row_count(rows: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the table's row_count."""
    return rows.agg(count("*").alias("row_count"))


def null_counts(rows: DataFrame) -> DataFrame:
    """Compute the count and fraction of nulls in each column in a single scan."""
    null_count_exprs = [count_if(isnull(name)).alias(name) for name in rows.columns]
    counts = rows.agg(count("*").alias("_rows"), *null_count_exprs)
    return counts.unpivot("_rows", rows.columns, "column_name", "null_count").select(
        "column_name",
        col("_rows").alias("row_count"),
        "null_count",
        ratio("null_count", "_rows").alias("null_share"),
    )


def key_violations(rows: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row_count.

    Non-null keys are mostly unique, so they are repartitioned by row count before aggregation.
    Keys containing a null tend to repeat, so they are partially aggregated before the shuffle.
    """
    has_null = any_null(*keys)
    subsets = repartition_by_row_count(
        rows.filter(~has_null), rows.count(), *keys
    ), rows.filter(has_null)
    return (
        union_by_name(
            subset.groupBy(*keys).agg(count("*").alias("row_count"))
            for subset in subsets
        )
        .withColumns({"is_repeated": col("row_count") > 1, "has_null": has_null})
        .filter(col("is_repeated") | col("has_null"))
    )


def check_key_uniqueness(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row comparing the row and exact distinct key counts; null counts as a value."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return key_counts.agg(
        coalesce(F.sum("_rows"), lit(0)).alias("row_count"),
        count("*").alias("distinct_keys"),
        coalesce(F.sum(when(any_null(*keys), col("_rows"))), lit(0)).alias("null_rows"),
    ).withColumn("is_unique", col("row_count") == col("distinct_keys"))


def _latest_first_ordering(rows: DataFrame) -> list[Column]:
    tiebreakers = [asc_nulls_last(name) for name in LINE_KEY if name in rows.columns]
    return [desc_nulls_last("order_date"), *tiebreakers]


def get_latest_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows by order_date, breaking ties by ascending line key."""
    return rows.orderBy(_latest_first_ordering(rows)).limit(limit)


def preview_latest(
    rows: DataFrame, limit: int, date_hint: date | None = None
) -> list[Row]:
    """Collect the result of `get_latest_rows` for a stored table without reading it in full.

    A lower bound on order_date lets the scan skip older row groups. The start of the month of
    `date_hint` is tried first; otherwise the bound is found by scanning only the date column.
    """
    if date_hint:
        recent = get_latest_rows(
            rows.filter(col("order_date") >= date_hint.replace(day=1)), limit
        )
        if len(preview := recent.collect()) == limit:
            return preview
    latest_dates = get_latest_rows(rows.select("order_date").dropna(), limit).collect()
    if len(latest_dates) == limit:
        rows = rows.filter(col("order_date") >= latest_dates[-1].order_date)
    return get_latest_rows(rows, limit).collect()


def get_latest_rows_per_table(
    tables: Mapping[str, DataFrame], limits: Mapping[str, int]
) -> DataFrame:
    """Return the date, key and rank of the latest rows in each table."""
    previews = {
        name: get_latest_rows(rows, limits[name]) for name, rows in tables.items()
    }
    output_columns = ("order_date", *LINE_KEY)
    rows = profile_tables(
        previews, lambda df: df.select([c for c in output_columns if c in df.columns])
    )
    rank = row_number().over(
        Window.partitionBy("table_name").orderBy(_latest_first_ordering(rows))
    )
    return rows.select(
        "table_name", rank.alias("place"), *rows.drop("table_name").columns
    )
