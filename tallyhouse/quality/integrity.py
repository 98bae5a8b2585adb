"""Referential integrity and consistency checks for the stored layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
)

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.measures import line_count, revenue, sales_amount
from tallyhouse.functions.nulls import differs
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.profiles import check_key_uniqueness
from tallyhouse.schemas import CUSTOMER_KEY, LINE_KEY
from tallyhouse.semantic.entities import DIMENSIONS, Dimension
from tallyhouse.semantic.model import SalesModel


def _summarize_foreign_key_usage(model: SalesModel, dimension: Dimension) -> DataFrame:
    """Aggregate facts by foreign key value; is_known is null if no dimension row matches."""
    fact_totals = model.facts.groupBy(dimension.key).agg(line_count(), revenue())
    dimension_keys = model.members(dimension).select(
        dimension.key, lit(True).alias("is_known")
    )
    return fact_totals.join(dimension_keys, dimension.key, "left").withColumnRenamed(
        dimension.key, "key_value"
    )


def compute_key_coverage(model: SalesModel) -> DataFrame:
    """Count the facts with a null, orphaned or matched foreign key for each dimension."""
    conditions = {
        "fact_rows": lit(True),
        "null_rows": isnull("key_value"),
        "orphan_rows": isnotnull("key_value") & isnull("is_known"),
        "matched_rows": isnotnull("is_known"),
    }
    counts = [
        coalesce(F.sum(when(condition, col("line_count"))), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return union_by_name(
        _summarize_foreign_key_usage(model, dimension).agg(
            lit(dimension.key).alias("key_column"), *counts
        )
        for dimension in DIMENSIONS
    )


def find_orphan_keys(model: SalesModel) -> DataFrame:
    """Return non-null foreign keys with no dimension row, with their line count and revenue."""
    return union_by_name(
        _summarize_foreign_key_usage(model, dimension)
        .filter(isnotnull("key_value") & isnull("is_known"))
        .select(
            lit(dimension.key).alias("key_column"),
            col("key_value").cast("long"),
            "line_count",
            "revenue",
        )
        for dimension in DIMENSIONS
    )


def check_dimension_key_uniqueness(model: SalesModel) -> DataFrame:
    """Check whether the IDs and natural keys of each dimension are unique."""
    return union_by_name(
        check_key_uniqueness(model.table(dimension), keys).select(
            lit(dimension.table).alias("table_name"),
            lit(key_kind).alias("key_kind"),
            "*",
        )
        for dimension in DIMENSIONS
        for key_kind, keys in (
            ("id", dimension.identity),
            ("natural", dimension.natural_key),
        )
    )


def find_spelling_variants(model: SalesModel) -> DataFrame:
    """Return products whose items differ only in case or whitespace, which splits their sales.

    main_product_id is the variant with the most lines, with ties broken by the smallest ID.
    """
    product_sales = model.facts.groupBy("product_id").agg(line_count(), revenue())
    variant_window = Window.partitionBy(
        regexp_replace(normalize_text("item"), " ?, ?", ",")
    )
    main_product_id = first("product_id").over(
        variant_window.orderBy(desc("line_count"), "product_id")
    )
    return (
        model.products.select("product_id", "item")
        .filter(isnotnull("item"))
        .join(product_sales, "product_id", "left")
        .fillna({"line_count": 0})
        .withColumns(
            {
                "main_product_id": main_product_id,
                "variant_count": count("*").over(variant_window),
            }
        )
        .filter(col("variant_count") > 1)
    )


def find_inconsistent_facts(facts: DataFrame) -> DataFrame:
    """Return facts whose stored sales_amount or date_key differs from the recomputed value."""
    return facts.select(
        *LINE_KEY,
        "sales_amount",
        sales_amount().alias("expected_amount"),
        "date_key",
        date_key("order_date").alias("expected_date_key"),
    ).filter(
        differs("sales_amount", "expected_amount")
        | differs("date_key", "expected_date_key")
    )


def find_inconsistent_orders(silver: DataFrame) -> DataFrame:
    """Return orders with multiple customers or dates, or with gaps in their line numbers."""
    line_number = col("sales_order_line_number")
    positive_line_number = when(line_number > 0, line_number)
    missing_count = coalesce(F.max(positive_line_number), lit(0)) - count_distinct(
        positive_line_number
    )
    return (
        silver.filter(isnotnull("sales_order_number"))
        .groupBy("sales_order_number")
        .agg(
            line_count(),
            count_distinct(*CUSTOMER_KEY).alias("customer_count"),
            count_distinct("order_date").alias("date_count"),
            missing_count.alias("missing_lines"),
        )
        .filter("customer_count > 1 OR date_count > 1 OR missing_lines > 0")
    )
