"""Sketch-based approximate aggregations, for when exact counting would shuffle too much data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import GRAINS, month_key, period_start
from tallyhouse.functions.measures import line_count, revenue
from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import AMOUNT_TOTAL
from tallyhouse.sources.storage import materialize

# 2^14 HyperLogLog registers take 16 KB at most and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {"customer": "customer_id", "order": "sales_order_number"}

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_STEPS = 250


def daily_summaries(facts: DataFrame) -> DataFrame:
    """Return the line count and mergeable HLL sketches of customers and orders for each day."""

    def hll_agg(column: str) -> Column:
        # Hash the values first: HLL sketches skip empty strings, which are valid order numbers.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    sketches = [
        hll_agg(column).alias(f"{name}_sketch")
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        facts.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(line_count(), *sketches)
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per day, month and year by merging daily sketches."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("order_date", grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(f"{name}_estimate")
        for name in _SKETCH_COLUMNS
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def estimate_order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value, grouped by each order's earliest month.

    Each quantile is the exact value of an order in that month. `percentile_approx` uses doubles,
    which lose precision on very large amounts. A second pass therefore sketches the decimal
    residuals of the orders that tie with the estimate as doubles, and selects the residual at the
    remaining rank.
    """
    orders = materialize(
        facts.filter(~any_null("sales_order_number", "order_date", "sales_amount"))
        .groupBy("sales_order_number")
        .agg(revenue(), month_key(F.min("order_date")).alias("yyyymm"))
        .drop("sales_order_number")
    )
    as_double = col("revenue").cast("double")
    estimates = percentile_approx(
        as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_estimates = materialize(
        orders.groupBy("yyyymm").agg(estimates.alias("estimates"))
    )
    quantile_grid = expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(_STEPS + 1))})"
    )

    def refine_quantile(index: int, q: float) -> Column:
        estimate = col("estimates")[index]
        base = estimate.cast("decimal(30,2)")
        is_tie = as_double == estimate
        residual = when(is_tie, col("revenue") - base)
        tie_rank = (q * count("*") - count_if(as_double < estimate)) / count_if(is_tie)
        step = greatest(least(F.round(tie_rank * _STEPS), lit(_STEPS)), lit(0)).cast(
            "int"
        )
        correction = percentile_approx(residual, quantile_grid, _QUANTILE_ACCURACY)[
            step
        ]
        return (base + correction).cast(AMOUNT_TOTAL)

    refined = [
        refine_quantile(i, q).alias(name)
        for i, (name, q) in enumerate(_QUANTILES.items())
    ]
    by_month = lookup(orders, monthly_estimates, ["yyyymm"]).groupBy(
        "yyyymm", "estimates"
    )
    return by_month.agg(count("*").alias("order_count"), *refined).drop("estimates")


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, Column], inv_support: int = 100
) -> DataFrame:
    """Find non-null string values that occur in roughly 1 / `inv_support` of the rows or more.

    Builds one frequent-items sketch per column in a single pass. With 100 counters per possible
    heavy hitter, the estimation error is below 3% of the threshold. Filtering at 75% of the
    threshold therefore returns every heavy hitter and no value below 50% of the threshold.
    """
    capacity = 100 * inv_support
    sketches = [
        call_function("approx_top_k", value, lit(2 * inv_support), lit(capacity)).alias(
            name
        )
        for name, value in columns.items()
    ]
    estimates = inline("frequent").alias("key_value", "line_estimate")
    return (
        df.agg(count("*").alias("total_lines"), *sketches)
        .unpivot("total_lines", list(columns), "key_column", "frequent")
        .select("key_column", estimates, "total_lines")
        .filter(isnotnull("key_value"))
        .filter(col("line_estimate") * inv_support * 4 >= col("total_lines") * 3)
    )
