"""Semantic layer queries over the Gold tables in a warehouse root or export folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import union_by_name
from tallyhouse.semantic import publish
from tallyhouse.semantic.comparisons import Period, compare_by_terms
from tallyhouse.semantic.entities import (
    CUSTOMER,
    DATE,
    DEFAULT_SUMS,
    DIMENSIONS,
    ENTITIES,
    PRODUCT,
)
from tallyhouse.semantic.model import SalesModel
from tallyhouse.semantic.requests import answer_requests
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def semantic_model_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and return its wide view of the facts with all dimension attributes."""
    warehouse = Warehouse.scratch(spark, folder, *[entity.table for entity in ENTITIES])
    return spark.table(publish.publish_model(warehouse))


def entity_graph_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the graph and return the edges from each sale to its customer, product and date."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_graph(SalesModel.read(spark, folder), warehouse)
    return warehouse.table(publish.EDGES_TABLE).read()


def entity_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact as a Sales entity with typed properties and an `identity_valid` flag."""
    return publish.build_sales_entities(read_table(spark, folder, "gold_facts"))


def entity_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return every Customer, Product and Date entity with its count of related sales."""
    model = SalesModel.read(spark, folder)
    members = union_by_name(
        publish.build_dimension_entities(model, dimension) for dimension in DIMENSIONS
    )
    return members.select(*members.drop("sales_links").columns, "sales_links")


def model_default_sums(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("year_number", "item_name"),
    measures: Sequence[str] = DEFAULT_SUMS,
) -> DataFrame:
    """Compute the model's default sums, grouped by any fact or dimension attributes."""
    return SalesModel.read(spark, folder).summarize(measures, by)


def slice_facts(
    spark: SparkSession,
    folder: str,
    dates: str = "year_number = 2020",
    products: str = "item_size IN ('M', 'G')",
    customers: str = "endswith(email, '@correio.example')",
) -> DataFrame:
    """Filter facts by a SQL predicate on each dimension. An empty predicate applies no filter."""
    conditions = {DATE: dates, PRODUCT: products, CUSTOMER: customers}
    filters = {
        entity: expr(condition) for entity, condition in conditions.items() if condition
    }
    return SalesModel.read(spark, folder).slice(filters)


def products_of_customers(
    spark: SparkSession, folder: str, email_suffix: str = "@firma.test"
) -> DataFrame:
    """Return products bought by customers matching `email_suffix`, with distinct buyer counts."""
    filters = {CUSTOMER: col("email").endswith(email_suffix)}
    return SalesModel.read(spark, folder).traverse(CUSTOMER, filters, PRODUCT)


def customers_of_products(
    spark: SparkSession, folder: str, name_part: str = "Bike", year: int = 2020
) -> DataFrame:
    """Return buyers of products matching `name_part` in `year`, with distinct product counts."""
    filters = {
        PRODUCT: col("item_name").contains(name_part),
        DATE: col("year_number") == year,
    }
    buyers = SalesModel.read(spark, folder).traverse(PRODUCT, filters, CUSTOMER)
    return buyers.select("customer_id", "customer_name", "email", "product_count")


def compare_named_periods(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = (
        "Faturamento",
        "Qtd",
        "Imposto",
        "Faturamento médio",
        "Preço unitário médio",
        "Número de pedidos",
        "Ticket médio",
    ),
    by: Sequence[str] = ("Cliente", "Produto", "Tamanho"),
    base: Period = (None, "Ago-2020"),
    other: Period = ("Set-2020", "202108"),
) -> DataFrame:
    """Compare totals, averages and order counts for two month ranges, overall and by breakdown."""
    return compare_by_terms(SalesModel.read(spark, folder), measures, by, base, other)


def answer_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each structured metric request using its own measure, filters and period."""
    requests = read_table(spark, folder, "metric_requests")
    return answer_requests(requests, read_table(spark, folder, "gold_facts"))
