"""Validate and profile incoming typed order lines, and preview the effect of loading them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import AUDIT_CUTOFF, flag_before, month_key, utc_day
from tallyhouse.functions.measures import line_count
from tallyhouse.functions.nulls import any_null, differs
from tallyhouse.functions.text import (
    clean_name,
    trim_and_lower,
    is_missing,
    concat_matching_names,
)
from tallyhouse.lines import line_id, get_line_versions, latest_version_order
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import keep_first
from tallyhouse.schemas import AMOUNT_FIELDS, LINE_KEY, LINE_VALUES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Table

# Feeds export weekly, so a line older than this missed its scheduled export.
LATE_AFTER_DAYS = 7


def rule_violations() -> Column:
    """Return the comma-separated rules a line violates, or an empty string if it is valid."""
    return concat_matching_names(
        {
            "no_key": is_missing("sales_order_number")
            | isnull("sales_order_line_number"),
            "no_date": isnull("order_date"),
            "future_date": col("order_date") > utc_day("exported_ts"),
            "no_item": is_missing("item"),
            "no_amount": any_null(*AMOUNT_FIELDS),
        }
    )


def validate_lines(
    lines: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Write valid lines unchanged to `valid_table` and quarantine the rest with failure reasons."""
    checked_lines = lines.withColumn("reasons", rule_violations())
    is_valid = col("reasons") == ""
    run_concurrently(
        lines.sparkSession,
        lambda: valid_table.replace(checked_lines.filter(is_valid).drop("reasons")),
        lambda: quarantine_table.replace(checked_lines.filter(~is_valid)),
    )


def summarize_deduplication(lines: DataFrame) -> DataFrame:
    """Count each file's lines that are kept, superseded by a later file or duplicated within it."""
    counts_per_file = lines.groupBy(*LINE_KEY, "file_name").agg(
        count("*").alias("_winning")
    )
    latest_per_key = keep_first(counts_per_file, LINE_KEY, [desc("file_name")])
    incoming = lines.select("file_name", lit(1).alias("_read"))

    read_count = count("_read")
    kept_count = count("_winning")
    latest_line_count = coalesce(F.sum("_winning"), lit(0))
    return (
        union_by_name([incoming, latest_per_key.select("file_name", "_winning")])
        .groupBy("file_name")
        .agg(
            read_count.alias("lines_read"),
            kept_count.alias("lines_kept"),
            (read_count - latest_line_count).alias("lines_superseded"),
            (latest_line_count - kept_count).alias("lines_repeated"),
        )
    )


def _has_multiple_values(column: str, row_count: Column) -> Column:
    """Check whether a column varies within a group of `row_count` rows; null counts as a value."""
    return count(column).between(1, row_count - 1) | differs(
        F.min(column), F.max(column)
    )


def find_conflicting_versions(lines: DataFrame) -> DataFrame:
    """Return keys whose versions still conflict after cleaning, with the columns that differ.

    Duplicates are rare, so they are found using only the key columns before comparing their rows.
    """
    duplicate_keys = (
        lines.groupBy(*LINE_KEY).count().filter(col("count") > 1).drop("count")
    )
    duplicate_lines = get_line_versions(
        lookup(lines, duplicate_keys, LINE_KEY, "semi", nulls_match=True)
    )
    # One row per (key, version), plus one row per (key, file) with null value columns.
    versions_and_files = duplicate_lines.groupingSets(
        [[*LINE_KEY, *LINE_VALUES], [*LINE_KEY, "file_name"]], *duplicate_lines.columns
    ).agg(when(grouping("file_name") == 1, count("*")).alias("copies"))

    version_count = count("copies")
    differing_columns = concat_matching_names(
        {name: _has_multiple_values(name, version_count) for name in LINE_VALUES}
    )
    return (
        versions_and_files.groupBy(*LINE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            version_count.alias("version_count"),
            count("file_name").alias("file_count"),
            differing_columns.alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def preview_changes(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify incoming lines as 'insert', 'update' or 'unchanged' and list the changed columns."""
    versions = get_line_versions(lines).select(line_id(), "*")
    incoming = keep_first(versions, ["line_id"], latest_version_order("file_name"))
    conflict_flags = [
        _has_multiple_values(name, count("*")).alias(name) for name in LINE_VALUES
    ]
    stored = silver.groupBy(line_id()).agg(
        struct(*[F.min(name).alias(name) for name in LINE_VALUES]).alias("_old"),
        struct(*conflict_flags).alias("_mixed"),
    )
    is_matched = isnotnull("_old")
    changed_columns = concat_matching_names(
        {
            name: is_matched & (col("_mixed")[name] | differs(f"_old.{name}", name))
            for name in LINE_VALUES
        }
    )
    change_type = (
        when(~is_matched, "insert")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return incoming.join(stored, "line_id", "left").select(
        *LINE_KEY,
        "file_name",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def summarize_rule_impact(lines: DataFrame, cutoff: date = AUDIT_CUTOFF) -> DataFrame:
    """Count the incoming lines affected by each cleaning and flagging rule, per file."""
    name = col("customer_name")
    email = col("email")
    rule_conditions = {
        "names_defaulted": is_missing(name),
        "names_trimmed": ~is_missing(name) & (clean_name(name) != name),
        "emails_defaulted": email.isNull(),
        "emails_emptied": email.isNotNull() & is_missing(email),
        "emails_changed": ~is_missing(email) & (trim_and_lower(email) != email),
        "lines_flagged": flag_before("order_date", cutoff),
    }
    counts = [
        count_if(condition).alias(rule) for rule, condition in rule_conditions.items()
    ]
    return lines.groupBy("file_name").agg(line_count(), *counts)


def summarize_arrival_delays(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize first-arrival delays and resend windows by order month.

    Each line uses the earliest order date in its first export; lines without one are excluded.
    """
    arrival_sort_key = struct(
        "exported_ts", isnull("order_date").alias("undated"), "order_date"
    )
    arrivals = (
        lines.groupBy(*LINE_KEY)
        .agg(
            F.min(arrival_sort_key).alias("first"),
            F.max("exported_ts").alias("last_ts"),
        )
        .select(
            col("first.exported_ts").alias("first_ts"), "last_ts", "first.order_date"
        )
        .filter(isnotnull("order_date"))
    )
    delay_days = datediff(utc_day("first_ts"), "order_date")
    return arrivals.groupBy(month_key("order_date").alias("yyyymm")).agg(
        count("*").alias("key_count"),
        count_if(delay_days > late_after_days).alias("late_keys"),
        F.max(delay_days).alias("max_delay_days"),
        count_if(col("last_ts") > col("first_ts")).alias("resent_keys"),
        F.max(datediff(utc_day("last_ts"), utc_day("first_ts"))).alias(
            "max_resend_days"
        ),
    )
