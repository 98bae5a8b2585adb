"""Order line version history (SCD Type 2), for auditing the values that Silver overwrites."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from tallyhouse.functions.dates import utc_run_time
from tallyhouse.functions.nulls import differs
from tallyhouse.lines import clean_lines, latest_version_order
from tallyhouse.operators.ranking import keep_first
from tallyhouse.schemas import LINE_KEY, LINE_VALUES
from tallyhouse.sources.tables import Table

HISTORY_TABLE = "order_line_history"


def build_line_history(lines: DataFrame) -> DataFrame:
    """Return one row per version of each cleaned line, effective from valid_from to valid_to.

    A new version starts whenever the values differ from the previous export, even if they revert
    to earlier ones. valid_to is null for the current version. Lines are first deduplicated by key
    and export time, which keeps window partitions small even for heavily skewed keys.
    """
    exports = keep_first(
        clean_lines(lines),
        [*LINE_KEY, "exported_ts"],
        latest_version_order("file_name"),
    )
    window = Window.partitionBy(*LINE_KEY).orderBy("exported_ts")
    values = struct(*LINE_VALUES)
    changes = exports.withColumn("is_change", differs(values, lag(values).over(window)))
    return changes.filter("is_change").select(
        *LINE_KEY,
        row_number().over(window).alias("version"),
        *LINE_VALUES,
        "file_name",
        col("exported_ts").alias("valid_from"),
        lead("exported_ts").over(window).alias("valid_to"),
    )


def write_history(lines: DataFrame, history: Table) -> DataFrame:
    """Overwrite the table with the history of all delivered lines and return its contents."""
    history.replace(build_line_history(lines))
    return history.read()


def get_lines_as_of(history: Table, as_of: datetime) -> DataFrame:
    """Return the version of each line in effect at `as_of`. valid_from is inclusive."""
    as_of_ts = lit(utc_run_time(as_of))
    valid_to = col("valid_to")
    return history.read().filter(
        (col("valid_from") <= as_of_ts) & (valid_to.isNull() | (valid_to > as_of_ts))
    )
