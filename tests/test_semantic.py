"""Test the semantic layer with non-default parameters, and its published views and tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.rules_sql import REVENUE
from tallyhouse.plans.loads import load_delivery
from tallyhouse.schemas import (
    GOLD_CUSTOMERS,
    GOLD_DATES,
    GOLD_FACTS,
    GOLD_PRODUCTS,
    ORDER_LINES,
)
from tallyhouse.semantic import publish
from tallyhouse.semantic.comparisons import compare_by_terms
from tallyhouse.semantic.entities import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    ENTITIES,
    PRODUCT,
    SALES,
)
from tallyhouse.semantic.model import SalesModel
from tallyhouse.semantic.queries_sql import SEMANTIC_MODEL_PUBLISH
from tests.support import assert_matches_sql, to_multiset, create_df, make_order_line


@pytest.fixture
def model(spark, awkward_export) -> SalesModel:
    return SalesModel.read(spark, awkward_export)


def properties(table) -> dict[str, str]:
    return dict(table.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())


@pytest.fixture
def small_model(spark) -> SalesModel:
    """Build a model from synthetic (order, product, month of 2019, price, amount) sales."""
    sales = [
        ("A", 1, 7, 10, 20),
        ("A", 2, 8, 30, 40),
        ("B", 1, 8, 50, 90),
        ("B", 1, 8, None, 20),
    ]
    columns = (
        "sales_order_number",
        "product_id",
        "order_date",
        "unit_price",
        "sales_amount",
    )
    facts = [
        dict(
            zip(columns, (order_number, product_id, date(2019, month, 1), *amounts)),
            date_key=month,
        )
        for order_number, product_id, month, *amounts in sales
    ]
    dates = [{"date_key": month, "yyyymm": f"20190{month}"} for month in (7, 8)]
    return SalesModel(
        create_df(spark, GOLD_FACTS, facts),
        create_df(spark, GOLD_CUSTOMERS, []),
        create_df(spark, GOLD_PRODUCTS, [(1, "Cap, M", "Cap", "M")]),
        create_df(spark, GOLD_DATES, dates),
    )


def test_comparison_supports_overlapping_and_open_ended_periods(small_model):
    measures = ["Total", "Número de pedidos"]
    periods = [(None, "Jul-2019"), ("201907", None)]
    assert set(
        to_multiset(compare_by_terms(small_model, measures, ["Variação"], *periods))
    ) == {
        ("all", None, "Total", 20, 170, 8.5),
        ("all", None, "Número de pedidos", 1, 2, 2),
        ("Variação", "M", "Total", 20, 130, 6.5),
        ("Variação", "M", "Número de pedidos", 1, 2, 2),
        ("Variação", None, "Total", None, 40, None),
        ("Variação", None, "Número de pedidos", 0, 1, None),
    }
    totals_df = compare_by_terms(small_model, ["Total"], [], *periods)
    assert to_multiset(totals_df) == {("all", None, "Total", 20, 170, 8.5): 1}


def test_denormalized_rows_match_published_view(model, awkward_export):
    assert_matches_sql(model.wide(), SEMANTIC_MODEL_PUBLISH, awkward_export)


def test_summary_groups_by_attributes_from_all_dimensions(model, awkward_export):
    summary_df = model.summarize(
        ["sales_amount"], ["first_name", "item_size", "mmmyyyy"]
    )
    expected_sql = f"""SELECT first_name, item_size, mmmyyyy, {REVENUE} AS sum_sales_amount
                   FROM ({SEMANTIC_MODEL_PUBLISH}) GROUP BY ALL"""
    assert_matches_sql(summary_df, expected_sql, awkward_export)


def test_summary_reads_only_required_dimensions(model):
    input_files = " ".join(
        model.summarize(["tax"], ["item_name", "customer_id"]).inputFiles()
    )
    assert (
        PRODUCT.table in input_files
        and CUSTOMER.table not in input_files
        and DATE.table not in input_files
    )


def test_traversal_from_dates_to_customers(model, awkward_export):
    customers_df = model.traverse(DATE, {DATE: col("year_number") == 2019}, CUSTOMER)
    expected_sql = """SELECT c.*, count(DISTINCT date_key) AS date_count
                  FROM gold_customers c JOIN gold_facts USING (customer_id)
                  JOIN gold_dates USING (date_key) WHERE year_number = 2019 GROUP BY ALL"""
    assert_matches_sql(customers_df, expected_sql, awkward_export)


def test_published_view_reflects_subsequent_loads(spark, warehouse):
    load_delivery(warehouse, create_df(spark, ORDER_LINES, [make_order_line()]))
    view = publish.publish_model(warehouse)
    assert spark.table(view).count() == 1
    load_delivery(
        warehouse,
        create_df(spark, ORDER_LINES, [make_order_line("SO2", customer_name="Rui")]),
    )
    assert set(to_multiset(spark.sql(f"SELECT first_name FROM {view}"))) == {
        ("Ana",),
        ("Rui",),
    }

    column_comments = {
        column.name: column.description for column in spark.catalog.listColumns(view)
    }
    assert "before tax" in column_comments["unit_price"]
    table_properties = properties(warehouse.gold.facts)
    assert table_properties["aggregation.sales_amount"] == "sum"
    assert (
        table_properties["relationship.placedBy"]
        == "customer_id -> gold_customers.customer_id"
    )


def test_published_graph_has_no_dangling_edges(model, warehouse):
    publish.publish_graph(model, warehouse)
    nodes = {}
    for entity in ENTITIES:
        table = warehouse.table(f"entity_{entity.name.lower()}")
        nodes[entity] = to_multiset(table.read().select(*entity.identity))
        assert set(nodes[entity].values()) == {1}
        assert properties(table)["synonyms"].split(", ") == list(entity.synonyms)

    edges_df = warehouse.table(publish.EDGES_TABLE).read()
    assert set(to_multiset(edges_df.select(*SALES.identity))) <= set(nodes[SALES])
    for dimension in DIMENSIONS:
        target_ids_df = edges_df.filter(col("target_entity") == dimension.name).select(
            "target_id"
        )
        assert set() < set(to_multiset(target_ids_df)) <= set(nodes[dimension])
