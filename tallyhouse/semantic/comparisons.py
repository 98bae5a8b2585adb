"""Period-over-period comparisons, with measures and breakdowns specified as business terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    last_day,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.measures import ratio
from tallyhouse.operators.subtotals import subtotals
from tallyhouse.semantic.measures import get_measures
from tallyhouse.semantic.model import SalesModel
from tallyhouse.semantic.vocabulary import parse_month, resolve

OVERALL = "all"

# Inclusive (start, end) month labels; None means unbounded.
Period = tuple[str | None, str | None]


def _is_in_period(period: Period) -> Column:
    start, end = (None if label is None else parse_month(label) for label in period)
    order_date = col("order_date")
    after_start = order_date >= start if start else order_date.isNotNull()
    return after_start & (order_date <= last_day(lit(end))) if end else after_start


def compare_by_terms(
    model: SalesModel,
    measures: Sequence[str],
    by: Sequence[str],
    base: Period,
    other: Period,
) -> DataFrame:
    """Compute each measure for both periods and their ratio, per breakdown member and overall.

    Breakdowns and measures are labeled with the requested terms. A member, including null, appears
    if it has facts in either period. The periods may overlap or be disjoint. The facts are scanned
    once, or once per distinct-count column, and only the required dimensions are joined.
    """
    requested = dict(
        zip(measures, get_measures([resolve(term)[0] for term in measures]))
    )
    levels = {term: resolve(term) for term in by if term != OVERALL} | {OVERALL: []}
    distinct_cols = [
        measure.counted for measure in requested.values() if measure.counted
    ]
    aggs = {
        name: agg
        for m in requested.values()
        for name, agg in m.additive_parts().items()
    }

    in_base = _is_in_period(base)
    in_other = _is_in_period(other)
    period_labels = array_compact(array(when(in_base, "base"), when(in_other, "other")))
    required_cols = dict.fromkeys(
        [*(c for cols in levels.values() for c in cols), *distinct_cols]
    )
    facts = model.attach(model.facts.filter(in_base | in_other), list(required_cols))
    # Copy the distinct-count columns because they may also be grouping keys.
    distinct_copies = {f"counted_{name}": col(name) for name in distinct_cols}
    totals = subtotals(
        facts.withColumn("side", explode(period_labels)).withColumns(distinct_copies),
        {term: ["side", *cols] for term, cols in levels.items()},
        aggs,
        {f"distinct_{name}": f"counted_{name}" for name in distinct_cols},
    )

    def pivot_measures(side: str) -> Column:
        def get_agg(name: str) -> Column:
            value = F.max(when(col("side") == side, col(name)))
            return value if name.startswith("sum_") else coalesce(value, lit(0))

        return array(
            *[m.of_parts(get_agg).cast("double") for m in requested.values()]
        ).alias(side)

    base_value, other_value = (col(side)[col("place")] for side in ("base", "other"))
    return (
        totals.groupBy(col("level_name").alias("breakdown"), _member_label(levels))
        .agg(pivot_measures("base"), pivot_measures("other"))
        .select("*", posexplode(lit(list(requested))).alias("place", "measure"))
        .withColumns({"base_value": base_value, "other_value": other_value})
        .withColumn("ratio", ratio(other_value, base_value))
        .drop("base", "other", "place")
    )


def _member_label(levels: dict[str, list[str]]) -> Column:
    """Format each row's grouping key as a string, joining composite key values with '/'."""

    def format_key(cols: list[str]) -> Column:
        string_cols = [col(name).cast("string") for name in cols]
        return concat_ws("/", *string_cols) if len(string_cols) > 1 else string_cols[0]

    level = col("level_name")
    cases = [
        when(level == term, format_key(cols)) for term, cols in levels.items() if cols
    ]
    return coalesce(*cases, lit(None).cast("string")).alias("member")
