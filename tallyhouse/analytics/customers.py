"""Customer totals, frequency, order value, top products, cohorts, RFM and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    datediff,
    desc,
    first,
    isnotnull,
    lag,
    lit,
    when,
)

from tallyhouse.analytics.products import ranking_order
from tallyhouse.functions.dates import period_index, period_start
from tallyhouse.functions.measures import (
    amount_or_zero,
    line_count,
    order_count,
    ratio,
    revenue,
    units,
)
from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import (
    top_n_per_group,
    with_quantile_scores,
    with_running_totals,
)
from tallyhouse.schemas import AMOUNT_TOTAL, CUSTOMER_KEY, DATE
from tallyhouse.semantic import entities
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources.storage import materialize


def _join_customer_attributes(
    model: SalesModel, customer_totals: DataFrame
) -> DataFrame:
    """Join customer attributes onto per-customer totals.

    One row per customer means no key skew, so a plain join can reuse the aggregation's shuffle.
    """
    return model.customers.select("customer_id", *CUSTOMER_KEY).join(
        customer_totals, "customer_id", "right"
    )


def aggregate_by_customer(model: SalesModel) -> DataFrame:
    """Aggregate revenue, units and lines by customer id, including ids not in the dimension."""
    return _join_customer_attributes(
        model, model.facts.groupBy("customer_id").agg(revenue(), units(), line_count())
    )


def compute_average_order_value(model: SalesModel) -> DataFrame:
    """Compute each customer's average revenue per order (not per order line)."""
    valid_facts = model.facts.filter(~any_null("customer_id", "sales_order_number"))
    totals = valid_facts.groupBy("customer_id").agg(revenue(), order_count())
    return _join_customer_attributes(
        model, totals.withColumn("average_ticket", ratio("revenue", "order_count"))
    )


def frequency(facts: DataFrame) -> DataFrame:
    """Compute each customer's order count, active days, first and last dates, and purchase gaps."""
    valid_facts = facts.filter(isnotnull("customer_id"))
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    activity_stats = (
        valid_facts.select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("order_date").alias("active_days"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )
    return (
        valid_facts.groupBy("customer_id")
        .agg(order_count())
        .join(activity_stats, "customer_id")
    )


def get_top_products(model: SalesModel, count: int = 3) -> DataFrame:
    """Return each customer's top `count` products by units, net of returns.

    Products missing from the product dimension are excluded.
    """
    valid_facts = model.facts.filter(~any_null("customer_id", "quantity"))
    unit_totals = valid_facts.groupBy("customer_id", "product_id").agg(units())
    candidates = lookup(
        unit_totals,
        model.products.select("product_id", "item"),
        ["product_id"],
        "inner",
    )
    top_products = top_n_per_group(
        candidates, ["customer_id"], ranking_order("units"), count
    )
    return top_products.select("customer_id", "place", "product_id", "item", "units")


def get_sales_in_month(model: SalesModel, email: str, yyyymm: str) -> DataFrame:
    """Return one row of sales totals for customers with `email` in `yyyymm` (e.g. '201908')."""
    filters = {
        entities.CUSTOMER: col("email") == email,
        entities.DATE: col("yyyymm") == yyyymm,
    }
    return model.slice(filters).agg(revenue(), units(), line_count(), order_count())


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = period_index("month", "month") - period_index(
        "cohort_month", "month"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        facts.filter(~any_null("customer_id", "order_date"))
        .groupBy("customer_id", period_start("order_date", "month").alias("month"))
        .agg(revenue())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size").alias("retention"),
            col("revenue").cast(AMOUNT_TOTAL),
        )
    )


def compute_rfm_metrics(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency_days, order_count and revenue, ignoring undated facts.

    Recency is relative to the latest order date across all customers, not the current date.
    """
    customer_metrics = materialize(
        facts.filter(~any_null("customer_id", "order_date"))
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_date"), order_count(), revenue())
    )
    reference_date = lit(customer_metrics.agg(F.max("last_date")).first()[0]).cast(DATE)
    return customer_metrics.select(
        "customer_id",
        datediff(reference_date, "last_date").alias("recency_days"),
        "order_count",
        amount_or_zero("revenue").alias("revenue"),
    )


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score customers by exact quintile on recency, frequency and monetary value (5 is best)."""
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    return with_quantile_scores(compute_rfm_metrics(facts), score_inputs, 5)


def compute_revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute their cumulative share and ABC class.

    Class A covers the customers needed to reach 80% of revenue, and class B extends that to 95%.
    """
    paying_customers = (
        facts.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(revenue(), lit(1).alias("customers"))
        .filter(col("revenue") > 0)
    )
    sort_order = [desc("revenue"), asc("customer_id")]
    ranked = with_running_totals(paying_customers, sort_order, ["revenue", "customers"])

    def is_prior_share_below(percent: int) -> Column:
        prior_total = col("running_revenue") - col("revenue")
        return prior_total * 100 < col("total_revenue") * percent

    revenue_class = (
        when(is_prior_share_below(80), "A")
        .when(is_prior_share_below(95), "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "revenue",
        col("running_customers").alias("place"),
        ratio("running_revenue", "total_revenue").alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )
