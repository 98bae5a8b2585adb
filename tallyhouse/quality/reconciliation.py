"""Silver-to-Gold reconciliation: mismatches, pending restatements, lineage and audit flags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, trunc, when

from tallyhouse.functions.dates import month_key
from tallyhouse.functions.measures import (
    amount_or_zero,
    line_count,
    revenue,
    sales_amount,
)
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.schemas import LINE_KEY, LINE_VALUES
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources.storage import materialize


def _union_layers(silver: DataFrame, gold: DataFrame, *columns: str) -> DataFrame:
    """Union both layers with an `in_gold` flag, so that a groupBy can replace an outer join."""
    return union_by_name(
        df.select(*columns, lit(in_gold).alias("in_gold"))
        for df, in_gold in ((silver, False), (gold, True))
    )


def find_mismatches(silver: DataFrame, model: SalesModel) -> DataFrame:
    """Return order lines that are missing from one layer or differ in values or row count.

    Row counts use only the key columns. The value columns include long name strings, so they are
    compared only for keys present in both layers.
    """
    silver_count = col("silver_rows")
    gold_count = col("gold_rows")
    counts = materialize(
        _union_layers(silver, model.facts, *LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            count_if(~col("in_gold")).alias("silver_rows"),
            count_if("in_gold").alias("gold_rows"),
        )
    )
    common_keys = counts.filter((silver_count > 0) & (gold_count > 0))
    orders, facts = (
        lookup(df, common_keys, LINE_KEY, "semi", nulls_match=True)
        for df in (silver, model.facts)
    )
    facts = model.attach(facts, ["customer_name", "email", "item"])
    mismatched_keys = (
        _union_layers(orders, facts, *LINE_KEY, *LINE_VALUES)
        .groupBy(*LINE_KEY, *LINE_VALUES)
        .agg((F.min("in_gold") == F.max("in_gold")).alias("has_one_sided_version"))
        .filter("has_one_sided_version")
        .drop(*LINE_VALUES)
        .distinct()
    )
    comparison = lookup(counts, mismatched_keys, LINE_KEY, nulls_match=True)
    status = (
        when(gold_count == 0, "missing_in_gold")
        .when(silver_count == 0, "missing_in_silver")
        .when(col("has_one_sided_version"), "values_differ")
        .when(silver_count != gold_count, "counts_differ")
    )
    return comparison.select(
        *LINE_KEY, status.alias("status"), silver_count, gold_count
    ).dropna(subset="status")


def compute_pending_restatement(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the monthly revenue that the next Gold load would replace, correct and add.

    Each row is attributed to its own order month, so a date correction can move revenue between
    months.
    """
    incoming = silver.withColumn("sales_amount", sales_amount())
    in_gold = col("in_gold")
    # Pre-aggregate to at most two rows per key and month, regardless of the number of duplicates.
    amounts = (
        _union_layers(incoming, facts, *LINE_KEY, "order_date", "sales_amount")
        .groupBy(*LINE_KEY, in_gold, trunc("order_date", "month").alias("month"))
        .agg(revenue())
    )
    key_window = Window.partitionBy(*LINE_KEY)
    in_both = bool_or(in_gold).over(key_window) & bool_or(~in_gold).over(key_window)

    def sum_revenue_if(condition: Column) -> Column:
        return amount_or_zero(F.sum(when(condition, col("revenue"))))

    is_shared = col("is_shared")
    monthly_totals = (
        amounts.withColumn("is_shared", in_both)
        .groupBy("month")
        .agg(
            sum_revenue_if(in_gold).alias("revenue_before"),
            sum_revenue_if(in_gold & is_shared).alias("revenue_replaced"),
            sum_revenue_if(~in_gold & is_shared).alias("revenue_corrected"),
            sum_revenue_if(~in_gold & ~is_shared).alias("revenue_added"),
            sum_revenue_if(~(in_gold & is_shared)).alias("revenue_after"),
        )
    )
    return monthly_totals.select(month_key("month").alias("yyyymm"), "*").drop("month")


def _build_source_file_lookup(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*LINE_KEY).agg(F.max("file_name").alias("file_name"))


def revenue_by_source_file(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate Gold line counts and revenue by source file (null if unmatched in Silver)."""
    facts_with_file = lookup(
        facts, _build_source_file_lookup(silver), LINE_KEY, nulls_match=True
    )
    return facts_with_file.groupBy("file_name").agg(
        line_count(),
        revenue(),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def find_flagged_facts(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return facts flagged for audit, with their source file. Only Silver stores the flag."""
    flagged = lookup(
        facts, _build_source_file_lookup(silver.filter("is_flagged")), LINE_KEY, "inner"
    )
    columns = (
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "sales_amount",
        "file_name",
    )
    return flagged.select(*LINE_KEY, *columns)
