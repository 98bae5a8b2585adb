"""Test that sketch estimates stay within their stated error bounds."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import expr

from tallyhouse.analytics import queries
from tallyhouse.analytics.sketches import (
    find_heavy_hitters,
    estimate_order_value_quantiles,
)
from tallyhouse.schemas import GOLD_FACTS
from tests.support import read_exported_table, create_df, collect_records, run_sql


def test_approx_distinct_counts_are_within_error_bounds(spark, export):
    exact_counts = {
        (grain, row["start"]): row
        for grain in ("day", "month", "year")
        for row in run_sql(
            f"""SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS start, count(*) AS lines,
                       count(DISTINCT customer_id) AS customer,
                       count(DISTINCT sales_order_number) AS "order"
                FROM gold_facts WHERE order_date IS NOT NULL GROUP BY 1""",
            export,
        ).to_pylist()
    }
    estimates = collect_records(queries.approx_distinct_buyers(spark, export))
    assert sorted((row["grain"], row["period_start"]) for row in estimates) == sorted(
        exact_counts
    )
    for row in estimates:
        expected = exact_counts[row["grain"], row["period_start"]]
        assert row["line_count"] == expected["lines"]
        for name in ("customer", "order"):
            assert abs(row[f"{name}_estimate"] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )


def test_order_value_quantiles_handle_amounts_beyond_double_precision(spark):
    large_amount = Decimal("1234567890123456.78")
    amounts = [(1, large_amount)] + [
        (2, large_amount + Decimal(cents) / 100) for cents in range(1, 101)
    ]
    facts = [
        {
            "sales_order_number": f"SO{n}",
            "order_date": date(2020, month, 1),
            "sales_amount": amount,
        }
        for n, (month, amount) in enumerate(amounts)
    ]
    single_order_month, multi_order_month = sorted(
        estimate_order_value_quantiles(create_df(spark, GOLD_FACTS, facts)).collect()
    )
    assert single_order_month[2:] == (large_amount, large_amount, large_amount)
    for estimate, rank in zip(multi_order_month[2:], (50, 90, 99), strict=True):
        assert (estimate - large_amount) * 100 in (rank - 1, rank, rank + 1)


def test_order_value_quantiles_are_within_error_bounds(spark, export):
    monthly_orders = run_sql(
        """SELECT strftime(day, '%Y%m') AS yyyymm, list(value) AS tickets FROM (
               SELECT min(order_date) AS day, sum(sales_amount) AS value FROM gold_facts
               WHERE sales_order_number IS NOT NULL AND order_date IS NOT NULL
                 AND sales_amount IS NOT NULL
               GROUP BY sales_order_number)
           GROUP BY 1""",
        export,
    )
    order_values_by_month = {
        row["yyyymm"]: row["tickets"] for row in monthly_orders.to_pylist()
    }
    estimates = collect_records(queries.approx_ticket_quantiles(spark, export))
    assert sorted(row["yyyymm"] for row in estimates) == sorted(order_values_by_month)
    for row in estimates:
        values = order_values_by_month[row["yyyymm"]]
        assert row["order_count"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in values
            assert (
                sum(v < row[name] for v in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(v <= row[name] for v in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_heavy_hitters_are_within_error_bounds(spark, export):
    lines = read_exported_table(export, "order_lines")
    exact_counts = Counter(
        ("item", line["item"]) for line in lines if line["item"] is not None
    )
    emails = [line["email"] for line in lines if line["email"] is not None]
    exact_counts.update(("email", email.strip(" ").lower()) for email in emails)

    heavy_hitters = collect_records(queries.approx_heavy_keys(spark, export))
    estimates = {
        (row["key_column"], row["key_value"]): row["line_estimate"]
        for row in heavy_hitters
    }
    assert len(estimates) == len(heavy_hitters)
    assert all(row["total_lines"] == len(lines) for row in heavy_hitters)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(lines)
        assert abs(estimate - exact_counts[key]) <= 0.0025 * len(lines)


def test_heavy_hitters_are_found_when_sketch_is_at_capacity(spark):
    df = spark.range(600_000, numPartitions=6)
    value_col = expr("if(id % 100 = 0, '', if(id % 250 = 1, 'light', string(id)))")
    (heavy_hitter,) = collect_records(find_heavy_hitters(df, {"value": value_col}))
    assert (
        heavy_hitter["key_value"] == ""
        and abs(heavy_hitter["line_estimate"] - 6000) <= 1500
    )
