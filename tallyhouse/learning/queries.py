"""Queries that train and apply models on the tables in a warehouse root or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.learning import segments, tastes
from tallyhouse.sources.tables import read_table


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's RFM metrics and assignment to one of five k-means segments."""
    return segments.segment_customers(read_table(spark, folder, "gold_facts"))


def product_recommendations(
    spark: SparkSession, folder: str, train_before: date = date(2021, 4, 1)
) -> DataFrame:
    """Recommend ten new products per customer, holding out purchases from `train_before` onward."""
    facts = read_table(spark, folder, "gold_facts")
    return tastes.recommend(facts.filter(col("order_date") < train_before))
