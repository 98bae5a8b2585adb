"""Data quality reports on the tables in a warehouse root or an export.

Reports that write tables, such as a quarantine table, use a scratch warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import AUDIT_CUTOFF
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.loads import load_gold_if_valid
from tallyhouse.quality import deliveries, integrity, profiles, reconciliation
from tallyhouse.quality.files import validate_files
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources import raw
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

_LAYERS = {
    "bronze": ("order_lines",),
    "silver": ("silver_orders",),
    "gold": ("gold_facts", "gold_customers", "gold_products", "gold_dates"),
}
_LINE_TABLES = ("order_lines", "silver_orders", "gold_facts")
_PREVIEW_ROWS = {"silver_orders": 10, "gold_facts": 10, "gold_dates": 5}


def _read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    def read(name: str) -> DataFrame:
        is_raw = name == "order_lines"
        return (
            raw.read_delivered_lines(spark, folder)
            if is_raw
            else read_table(spark, folder, name)
        )

    return {name: read(name) for name in names}


def bronze_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each Bronze CSV file's header status and short, long and invalid line counts."""
    quarantine_table = Warehouse.scratch(spark).table("file_quarantine")
    return validate_files(spark, raw.bronze_folder(spark, folder), quarantine_table)


def order_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming lines quarantined for missing or inconsistent values, with the reasons."""
    warehouse = Warehouse.scratch(spark)
    valid_table = warehouse.table("valid_lines")
    quarantine_table = warehouse.table("line_quarantine")
    deliveries.validate_lines(
        raw.read_delivered_lines(spark, folder), valid_table, quarantine_table
    )
    output_columns = (
        "sales_order_number",
        "sales_order_line_number",
        "file_name",
        "reasons",
    )
    return quarantine_table.read().select(*output_columns)


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines that deduplication keeps and removes in each source file."""
    return deliveries.summarize_deduplication(raw.read_delivered_lines(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with conflicting versions, where deduplication loses information."""
    return deliveries.find_conflicting_versions(raw.read_delivered_lines(spark, folder))


def silver_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which lines the next Silver load would insert, update or leave unchanged."""
    silver = read_table(spark, folder, "silver_orders")
    return deliveries.preview_changes(raw.read_delivered_lines(spark, folder), silver)


def cleaning_rule_impact(
    spark: SparkSession, folder: str, cutoff: date = AUDIT_CUTOFF
) -> DataFrame:
    """Count the lines affected by each cleaning and flagging rule, per source file."""
    return deliveries.summarize_rule_impact(
        raw.read_delivered_lines(spark, folder), cutoff
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report first-arrival delays and resend windows by order month."""
    return deliveries.summarize_arrival_delays(raw.read_delivered_lines(spark, folder))


def quality_gate(
    spark: SparkSession, folder: str, allowed_violations: int = 0
) -> DataFrame:
    """Return the results of the Silver quality checks that gate the Gold load."""
    warehouse = Warehouse.scratch(spark, folder, "silver_orders")
    load_gold_if_valid(warehouse, allowed_violations=allowed_violations)
    return warehouse.table("quality_checks").read().drop("run_time", "layer", "reason")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every table in each layer."""
    return union_by_name(
        profiles.profile_tables(
            _read_tables(spark, folder, *names), profiles.row_count
        ).select(lit(layer).alias("layer"), "*")
        for layer, names in _LAYERS.items()
    )


def latest_rows_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the most recent orders, facts and dates as a spot check after a load."""
    return profiles.get_latest_rows_per_table(
        _read_tables(spark, folder, *_PREVIEW_ROWS), _PREVIEW_ROWS
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the incoming lines, Silver and the fact table."""
    return profiles.profile_tables(
        _read_tables(spark, folder, *_LINE_TABLES), profiles.null_counts
    )


def business_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order line keys in each layer that are duplicated or contain a null."""
    return profiles.profile_tables(
        _read_tables(spark, folder, *_LINE_TABLES), profiles.key_violations
    )


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts with a null, orphaned or matched foreign key for each dimension."""
    return integrity.compute_key_coverage(SalesModel.read(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys with no matching dimension row, along with the affected revenue."""
    return integrity.find_orphan_keys(SalesModel.read(spark, folder))


def dimension_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the IDs and natural keys of each dimension are unique."""
    return integrity.check_dimension_key_uniqueness(SalesModel.read(spark, folder))


def product_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that are spelling variants of the same item, with the sales of each."""
    return integrity.find_spelling_variants(SalesModel.read(spark, folder))


def fact_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts whose stored amount or date key differs from the recomputed value."""
    return integrity.find_inconsistent_facts(read_table(spark, folder, "gold_facts"))


def order_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver orders with multiple customers or dates, or with gaps in their line numbers."""
    return integrity.find_inconsistent_orders(
        read_table(spark, folder, "silver_orders")
    )


def silver_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines that are missing from Silver or Gold, or differ between them."""
    silver = read_table(spark, folder, "silver_orders")
    return reconciliation.find_mismatches(silver, SalesModel.read(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how the next Gold load would change each month's reported revenue."""
    silver, facts = _read_tables(spark, folder, "silver_orders", "gold_facts").values()
    return reconciliation.compute_pending_restatement(silver, facts)


def source_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold revenue by source file."""
    silver, facts = _read_tables(spark, folder, "silver_orders", "gold_facts").values()
    return reconciliation.revenue_by_source_file(facts, silver)


def flagged_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales lines flagged for audit, with their amounts and source file."""
    silver, facts = _read_tables(spark, folder, "silver_orders", "gold_facts").values()
    return reconciliation.find_flagged_facts(facts, silver)
