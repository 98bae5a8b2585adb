"""Order line cleaning and deduplication, shared by batch loads, streams and reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.dates import utc_run_time
from tallyhouse.functions.text import clean_name, normalize_email
from tallyhouse.operators.ranking import keep_first
from tallyhouse.schemas import LINE_KEY, LINE_VALUES


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean customer names and emails, leaving all other columns unchanged."""
    return lines.withColumns(
        {
            "customer_name": clean_name("customer_name"),
            "email": normalize_email("email"),
        }
    )


def latest_version_order(version_col: str) -> list[Column]:
    """Return the sort order for line versions: latest first, then values ascending, nulls last.

    Breaking ties on the value columns makes deduplication independent of input order.
    """
    return [desc(version_col), *[asc_nulls_last(name) for name in LINE_VALUES]]


def get_line_versions(lines: DataFrame) -> DataFrame:
    """Return the key, cleaned value columns and file_name of every input line."""
    return clean_lines(lines).select(*LINE_KEY, *LINE_VALUES, "file_name")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Clean and deduplicate order lines, keeping the version whose file name sorts last."""
    return keep_first(
        get_line_versions(lines), LINE_KEY, latest_version_order("file_name")
    )


def filter_modified_since(orders: DataFrame, since: datetime | None) -> DataFrame:
    """Return Silver rows modified at or after `since`, or all rows if `since` is None."""
    return orders.filter(col("modified_ts") >= utc_run_time(since)) if since else orders


def line_id() -> Column:
    """Encode the composite line key as a single non-null, collision-free string.

    Rows grouped by this ID can be joined on it without the extra shuffle a null-safe join needs.
    """
    order, line = LINE_KEY
    null_marker = when(isnull(order), "?")
    return concat_ws("", order, lit("/"), col(line).cast("string"), null_marker).alias(
        "line_id"
    )
