"""Market basket analysis. Each order is treated as a set of distinct products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, size

from tallyhouse.functions.measures import ratio
from tallyhouse.operators.cooccurrence import frequent_itemsets, find_frequent_pairs
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import materialize


def _get_basket_items(facts: DataFrame) -> DataFrame:
    """Return distinct non-null (order number, product id) pairs as (basket, item) rows."""
    basket_items = facts.select("sales_order_number", "product_id").dropna().distinct()
    return materialize(basket_items.toDF("basket", "item"))


def _count_orders(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _count_orders_per_product(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("orders"))


def find_product_pairs(facts: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    basket_items = _get_basket_items(facts)
    pairs, total_orders = run_concurrently(
        facts.sparkSession,
        lambda: find_frequent_pairs(basket_items),
        lambda: _count_orders(basket_items),
    )
    pairs = pairs.toDF("product_a", "product_b", "pair_orders")
    for side in ("a", "b"):
        order_counts = _count_orders_per_product(basket_items).toDF(
            f"product_{side}", f"orders_{side}"
        )
        pairs = lookup(pairs, order_counts, [f"product_{side}"])
    confidence = ratio("pair_orders", "orders_a")
    lift = ratio(
        col("pair_orders").cast("double") * total_orders,
        col("orders_a").cast("double") * col("orders_b"),
    )
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def find_frequent_itemsets(
    facts: DataFrame, support_denominator: int = 1000, min_orders: int = 5
) -> DataFrame:
    """Return frequent itemsets of two or more products.

    An itemset needs at least `min_orders` orders and support of at least 1 / `support_denominator`.
    """
    basket_items = _get_basket_items(facts)
    total_orders = _count_orders(basket_items)
    min_support_count = max(min_orders, -(-total_orders // support_denominator))
    return frequent_itemsets(basket_items, min_support_count).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        ratio("baskets", lit(total_orders)).alias("support"),
    )
