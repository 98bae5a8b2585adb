"""Evaluate a table of metric requests in a single pass over the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, unix_date, when

from tallyhouse.functions.text import trim_and_lower
from tallyhouse.operators.ranges import expand_to_requested_scopes, with_range_sums
from tallyhouse.semantic.vocabulary import MEASURE_SYNONYMS

_SCOPE_COLUMNS = ("customer_id", "product_id")

# Sentinel positions outside the valid date range. Facts with a null date sort before all dates,
# so they only match requests with no date bounds.
_BEFORE_UNDATED = -(2**40) - 1
_UNDATED = -(2**40)
_AFTER_ALL_DAYS = 2**40


def resolve_measure(term: Column | str) -> Column:
    """Map a term to its fact column name, case-insensitively. Unknown terms map to null."""
    measure_cases = [
        when(
            trim_and_lower(term).isin(column, *[word.lower() for word in synonyms]),
            column,
        )
        for column, synonyms in MEASURE_SYNONYMS.items()
    ]
    return coalesce(*measure_cases)


def answer_requests(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the resolved measure, matching fact count and measure total for each request.

    A request filters on customer_id, product_id and the range from date_from to date_to; null
    means no filter. A null fact value never matches a filter on that column. Requests with an
    unknown measure_term get null results.
    """

    def to_epoch_day(column: str) -> Column:
        return unix_date(column).cast("long")

    default_lower_bound = when(isnull("date_to"), _BEFORE_UNDATED).otherwise(_UNDATED)
    ranges = requests.select(
        "request_id",
        *_SCOPE_COLUMNS,
        resolve_measure("measure_term").alias("measure"),
        coalesce(to_epoch_day("date_from") - 1, default_lower_bound).alias("after"),
        coalesce(to_epoch_day("date_to"), lit(_AFTER_ALL_DAYS)).alias("through"),
    )

    value_columns = {"lines": lit(1)}
    for column in MEASURE_SYNONYMS:
        value_columns[f"sum_{column}"] = col(column)
        value_columns[f"count_{column}"] = isnotnull(column).cast("int")
    sales = facts.select(
        *_SCOPE_COLUMNS,
        coalesce(to_epoch_day("order_date"), lit(_UNDATED)).alias("position"),
        *[expr.alias(name) for name, expr in value_columns.items()],
    )
    points = expand_to_requested_scopes(
        sales, ranges, *_SCOPE_COLUMNS, list(value_columns)
    )

    measure_totals = [
        when((col("measure") == name) & (col(f"count_{name}") > 0), col(f"sum_{name}"))
        for name in MEASURE_SYNONYMS
    ]
    return with_range_sums(ranges, points, _SCOPE_COLUMNS, list(value_columns)).select(
        "request_id",
        "measure",
        when(isnotnull("measure"), col("lines")).alias("line_count"),
        coalesce(*[total.cast("decimal(38,4)") for total in measure_totals]).alias(
            "answer"
        ),
    )
