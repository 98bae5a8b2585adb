"""Business reports that read tables from a warehouse root or an export directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics import baskets, customers, networks, products, sales, sketches
from tallyhouse.functions.dates import month_key
from tallyhouse.functions.text import trim_and_lower
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources import raw
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def monthly_revenue_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, units and orders from raw lines, bypassing the warehouse layers."""
    return sales.aggregate_lines_by_month(raw.read_delivered_lines(spark, folder))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall sales totals and per-line averages."""
    return sales.compute_totals(read_table(spark, folder, "gold_facts"))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, units and orders by day, month and year."""
    return sales.by_period(read_table(spark, folder, "gold_facts"))


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by year, month and size, with all subtotals and the grand total."""
    return sales.compute_subtotals(SalesModel.read(spark, folder))


def compare_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue period over period by day, month and year, and year over year by month."""
    return sales.compute_period_changes(read_table(spark, folder, "gold_facts"))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue with MTD, YTD and trailing 28-day totals."""
    return sales.compute_running_totals(read_table(spark, folder, "gold_facts"))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, units and orders for each product sold."""
    return products.aggregate_by_product(SalesModel.read(spark, folder))


def best_selling_products(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products by units and by revenue."""
    return products.get_best_sellers(SalesModel.read(spark, folder), count)


def sales_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's sales broken down by size or variant."""
    return products.aggregate_by_size(SalesModel.read(spark, folder))


def product_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's monthly revenue, units, orders and revenue rank."""
    monthly_sales = products.aggregate_by_period(
        SalesModel.read(spark, folder), "month"
    )
    return monthly_sales.withColumnRenamed("period_start", "yyyymm").withColumn(
        "yyyymm", month_key("yyyymm")
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's returned units, refund amount and return rate."""
    return products.compute_return_rates(SalesModel.read(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price history, derived from its sales."""
    return products.build_price_history(read_table(spark, folder, "gold_facts"))


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and units for each customer with purchases."""
    return customers.aggregate_by_customer(SalesModel.read(spark, folder))


def customer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase frequency metrics for each customer."""
    return customers.frequency(read_table(spark, folder, "gold_facts"))


def customer_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's average order value."""
    return customers.compute_average_order_value(SalesModel.read(spark, folder))


def customer_top_products(
    spark: SparkSession, folder: str, count: int = 3
) -> DataFrame:
    """Return each customer's top products by net units purchased."""
    return customers.get_top_products(SalesModel.read(spark, folder), count)


def customer_sales_in_month(
    spark: SparkSession,
    folder: str,
    email: str = "pedidos@zuvarel.example",
    yyyymm: str = "201908",
) -> DataFrame:
    """Return sales totals for the given customer email and month."""
    return customers.get_sales_in_month(SalesModel.read(spark, folder), email, yyyymm)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(read_table(spark, folder, "gold_facts"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_table(spark, folder, "gold_facts"))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative revenue share."""
    return customers.compute_revenue_concentration(
        read_table(spark, folder, "gold_facts")
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with confidence and lift."""
    return baskets.find_product_pairs(read_table(spark, folder, "gold_facts"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two or more products bought in the same order."""
    return baskets.find_frequent_itemsets(read_table(spark, folder, "gold_facts"))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records that are likely one person with different emails or name spellings."""
    return networks.resolve_identities(read_table(spark, folder, "gold_customers"))


def entity_graph_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's and product's distance from the best seller in the purchase graph."""
    return networks.compute_distances_from_best_seller(
        read_table(spark, folder, "gold_facts")
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and orders per day, month and year from stored daily sketches."""
    summary_table = Warehouse.scratch(spark).table("daily_summaries")
    summary_table.replace(
        sketches.daily_summaries(read_table(spark, folder, "gold_facts"))
    )
    return sketches.estimate_distinct_counts(summary_table.read())


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each month."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, folder, "gold_facts")
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: emails and items that each appear in about 1% or more of raw lines."""
    lines = raw.read_delivered_lines(spark, folder)
    return sketches.find_heavy_hitters(
        lines, {"email": trim_and_lower("email"), "item": col("item")}
    )
