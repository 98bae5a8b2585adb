"""Sales volume and revenue aggregations, overall and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    inline,
    isnotnull,
    lead,
    lit,
    month,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from tallyhouse.functions.dates import GRAINS, month_key, period_index, period_start
from tallyhouse.functions.measures import (
    amount_or_zero,
    line_count,
    order_count,
    ratio,
    revenue,
    sales_amount,
    units,
)
from tallyhouse.lines import get_latest_lines
from tallyhouse.operators.subtotals import subtotals
from tallyhouse.schemas import AMOUNT_TOTAL
from tallyhouse.semantic.model import SalesModel

# Comparison name -> (grain, lookback offset in periods).
COMPARISONS = {
    "day": ("day", 1),
    "month": ("month", 1),
    "year": ("year", 1),
    "month_year_ago": ("month", 12),
}

DRILL_DOWN_LEVELS = {
    "year_month_size": ("year_number", "month_number", "item_size"),
    "year_month": ("year_number", "month_number"),
    "year_size": ("year_number", "item_size"),
    "year": ("year_number",),
    "size": ("item_size",),
    "total": (),
}


def compute_totals(facts: DataFrame) -> DataFrame:
    """Return one row with total revenue, units, tax, lines and orders, plus per-line averages."""
    return facts.agg(
        revenue(),
        units(),
        F.sum("tax").alias("total_tax"),
        line_count(),
        order_count(),
        ratio(F.sum("sales_amount"), count("sales_amount")).alias("average_amount"),
        ratio(F.sum("quantity"), count("quantity")).alias("average_quantity"),
    )


def aggregate_lines_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate raw order lines into monthly sales using the same rules as the warehouse loads."""
    monthly_sales = (
        get_latest_lines(lines)
        .withColumn("sales_amount", sales_amount())
        .groupBy(period_start("order_date", "month").alias("month"))
        .agg(revenue(), units(), order_count(), line_count())
    )
    return monthly_sales.select(month_key("month").alias("yyyymm"), "*").drop("month")


def by_period(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, units, lines and orders by day, month and year.

    Facts with a null order date form a separate group at each grain.
    """
    period_totals = subtotals(
        facts.withColumns(
            {grain: period_start("order_date", grain) for grain in GRAINS}
        ),
        levels={grain: [grain] for grain in GRAINS},
        sums={"revenue": revenue(), "units": units(), "line_count": line_count()},
        distinct={"order_count": "sales_order_number"},
    )
    period_cols = [
        col("level_name").alias("grain"),
        coalesce(*GRAINS).alias("period_start"),
    ]
    return period_totals.select(
        *period_cols, "revenue", "units", "line_count", "order_count"
    )


def compute_subtotals(model: SalesModel) -> DataFrame:
    """Roll up sales by year, month and size at each drill-down level with exact distinct counts."""
    date_parts = {
        "year_number": year("order_date"),
        "month_number": month("order_date"),
    }
    return subtotals(
        model.facts_with(["item_size"]).withColumns(date_parts),
        DRILL_DOWN_LEVELS,
        sums={"revenue": revenue(), "units": units()},
        distinct={"order_count": "sales_order_number", "customer_count": "customer_id"},
    )


def _aggregate_daily_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by non-null order date, bounding downstream work by the number of days."""
    return facts.filter(isnotnull("order_date")).groupBy("order_date").agg(revenue())


def compute_period_changes(
    facts: DataFrame, comparisons: dict[str, tuple[str, int]] | None = None
) -> DataFrame:
    """Compute period-over-period revenue changes at fixed calendar offsets.

    If the earlier period has no sales, the comparison is null; it never falls back to an older one.
    """
    # Split periods into series by index modulo offset, so the comparison period is one step back.
    period_structs = [
        struct(
            lit(name).alias("comparison"),
            period_start("order_date", grain).alias("period_start"),
            pmod(period_index("order_date", grain), lit(offset)).alias("series"),
            floor(period_index("order_date", grain) / offset).alias("step"),
        )
        for name, (grain, offset) in (comparisons or COMPARISONS).items()
    ]
    prior_window = (
        Window.partitionBy("comparison", "series").orderBy("step").rangeBetween(-1, -1)
    )
    change = (col("revenue") - col("previous_revenue")).cast(AMOUNT_TOTAL)
    return (
        _aggregate_daily_revenue(facts)
        .select(inline(array(*period_structs)), "revenue")
        .groupBy("comparison", "period_start", "series", "step")
        .agg(F.sum("revenue").cast(AMOUNT_TOTAL).alias("revenue"))
        .withColumn("previous_revenue", F.max("revenue").over(prior_window))
        .drop("series", "step")
        .withColumn("revenue_change", change)
        .withColumn("percent_change", ratio(change * 100, "previous_revenue"))
    )


def compute_running_totals(facts: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Compute gap-filled daily revenue with month-to-date, year-to-date and trailing totals."""
    # Fill date gaps by expanding each order date through the day before the next one.
    next_date = lead("order_date").over(Window.orderBy("order_date"))
    date_range = sequence(
        "order_date", coalesce(date_sub("following", 1), "order_date")
    )
    calendar = (
        _aggregate_daily_revenue(facts)
        .withColumn("following", next_date)
        .withColumn("calendar_date", explode(date_range))
    )
    daily_revenue = amount_or_zero(
        when(col("calendar_date") == col("order_date"), col("revenue"))
    )

    def sum_period_to_date(grain: str) -> Column:
        window = Window.partitionBy(period_start("calendar_date", grain)).orderBy(
            "calendar_date"
        )
        return amount_or_zero(F.sum(daily_revenue).over(window)).alias(
            f"{grain}_to_date"
        )

    trailing_window = Window.orderBy("calendar_date").rowsBetween(1 - trailing_days, 0)
    return calendar.select(
        "calendar_date",
        daily_revenue.alias("revenue"),
        sum_period_to_date("month"),
        sum_period_to_date("year"),
        amount_or_zero(F.sum(daily_revenue).over(trailing_window)).alias(
            f"trailing_{trailing_days}_days"
        ),
    )
