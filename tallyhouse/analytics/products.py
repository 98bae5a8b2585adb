"""Product analytics: totals, rankings, sales by size and period, returns and price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    min_by,
    when,
)

from tallyhouse.functions.dates import period_start
from tallyhouse.functions.measures import (
    amount_or_zero,
    line_count,
    order_count,
    ratio,
    revenue,
    units,
)
from tallyhouse.functions.nulls import any_null, differs
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.schemas import AMOUNT_TOTAL
from tallyhouse.semantic.entities import PRODUCT
from tallyhouse.semantic.model import SalesModel


def ranking_order(measure: str) -> list[Column]:
    """Return sort keys that rank products by `measure` descending, then item and id ascending."""
    return [desc(measure), asc_nulls_last("item"), asc("product_id")]


def aggregate_by_product(model: SalesModel) -> DataFrame:
    """Total revenue, units, lines and orders by product id, including ids not in the dimension."""
    totals = model.facts.groupBy("product_id").agg(
        revenue(), units(), line_count(), order_count()
    )
    return model.attach(totals, PRODUCT.attributes).select(
        *PRODUCT.columns, *totals.columns[1:]
    )


def get_best_sellers(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top `count` products by units and the top `count` by revenue.

    Products missing from the product dimension are excluded.
    """
    totals = model.facts.groupBy("product_id").agg(units(), revenue())
    score = when(col("ranked_by") == "units", col("units")).otherwise(col("revenue"))
    candidates = (
        totals.join(model.products.select("product_id", "item"), "product_id")
        .withColumn("ranked_by", explode(lit(["units", "revenue"])))
        .withColumn("score", score)
        .filter(isnotnull("score"))
    )
    top_products = top_n_per_group(
        candidates, ["ranked_by"], ranking_order("score"), count
    )
    return top_products.select(
        "ranked_by", "place", "product_id", "item", "units", "revenue"
    )


def aggregate_by_size(model: SalesModel) -> DataFrame:
    """Aggregate revenue and units by product name and size, with unit share within each name."""
    totals = model.facts.groupBy("product_id").agg(revenue(), units())
    units_per_name = F.sum("units").over(Window.partitionBy("item_name"))
    return (
        model.attach(totals, ["item_name", "item_size"])
        .groupBy("item_name", "item_size")
        .agg(
            F.sum("revenue").cast(AMOUNT_TOTAL).alias("revenue"),
            F.sum("units").alias("units"),
        )
        .withColumn("unit_share", ratio("units", units_per_name))
    )


def aggregate_by_period(model: SalesModel, grain: str = "month") -> DataFrame:
    """Aggregate product sales by day, month or year, and rank by revenue within each period."""
    period = period_start("order_date", grain).alias("period_start")
    totals = model.facts.groupBy("product_id", period).agg(
        revenue(), units(), order_count()
    )
    rank = F.rank().over(
        Window.partitionBy("period_start").orderBy(desc_nulls_last("revenue"))
    )
    return model.attach(totals, ["item"]).select(
        "product_id",
        "period_start",
        "item",
        "revenue",
        "units",
        "order_count",
        when(isnotnull("revenue"), rank).alias("revenue_rank"),
    )


def compute_return_rates(model: SalesModel) -> DataFrame:
    """Compute gross units sold, units returned, refund amount and return rate per product.

    A return is a line with a negative quantity. The rate is null if nothing was sold.
    """
    quantity = col("quantity").cast("long")
    refunds = F.sum(when(quantity < 0, -col("sales_amount")))
    totals = model.facts.groupBy("product_id").agg(
        F.sum(greatest(quantity, lit(0))).alias("units_sold"),
        F.sum(greatest(-quantity, lit(0))).alias("units_returned"),
        amount_or_zero(refunds).alias("refunded"),
    )
    rate = ratio("units_returned", "units_sold").alias("return_rate")
    return model.attach(totals, ["item"]).select(
        "product_id", "item", *totals.columns[1:], rate
    )


def build_price_history(facts: DataFrame) -> DataFrame:
    """Collapse each product's consecutive sales dates at the same price into validity intervals.

    The daily price is the maximum unit price, to ignore discounts. Days without sales do not end
    an interval.
    """
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        facts.filter(~any_null("product_id", "order_date", "unit_price"))
        .groupBy("product_id", "order_date")
        .agg(F.max("unit_price").alias("unit_price"), line_count())
        .withColumn("price_before", lag("unit_price").over(product_window))
        .withColumn(
            "run", count_if(differs("unit_price", "price_before")).over(product_window)
        )
        .groupBy("product_id", "run")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.max("order_date").alias("valid_to"),
            F.max("unit_price").alias("unit_price"),
            min_by("price_before", "order_date").alias("previous_price"),
            F.sum("line_count").alias("line_count"),
        )
        .drop("run")
    )
