"""Dry runs of the loads against the tables of a warehouse root or an export.

Each runs the real job in a scratch warehouse and returns what the job wrote, so the effect of a
load can be inspected before it is applied. The source folder is never modified.
"""

from contextlib import suppress
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length, sha2

from tallyhouse.functions.dates import AUDIT_CUTOFF, month_key
from tallyhouse.functions.measures import revenue, units
from tallyhouse.plans import bronze, gold, history, loads, repair, silver, validated
from tallyhouse.plans.fact_counts import count_facts
from tallyhouse.semantic.model import SalesModel
from tallyhouse.session import run_concurrently
from tallyhouse.sources import raw
from tallyhouse.sources.files import checksum_files, write_files
from tallyhouse.sources.order_csv import read_order_files
from tallyhouse.sources.tables import read_table, table_location
from tallyhouse.sources.warehouse import Warehouse

# Dry runs default to a fixed run time so that their results are comparable.
REHEARSAL_TIME = datetime(2022, 2, 1, tzinfo=timezone.utc)

_GOLD_TABLES = ("gold_dates", "gold_customers", "gold_products", "gold_facts")
_NATURAL_KEYS = ("customer_name", "email", "item")


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every archive into Bronze and return each Bronze file's origin, size and checksum."""
    warehouse = Warehouse.scratch(spark)
    archive_folder, bronze_folder = run_concurrently(
        spark,
        lambda: raw.restore_archives(spark, folder),
        lambda: raw.restore_bronze_files(spark, folder),
    )
    report = bronze.load_bronze(
        spark, archive_folder, bronze_folder, warehouse.database, REHEARSAL_TIME
    )
    origins = report.inventory.select("file_name", "archive_id", "member_path")
    return origins.join(checksum_files(spark, bronze_folder), "file_name", "right")


def archive_member_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every archive member, whether it would be extracted to Bronze, and if not, why."""
    return bronze.classify_members(read_table(spark, folder, "order_archives"))


def bronze_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which Bronze files the next load would add, modify or leave unchanged."""
    existing_files = read_table(spark, folder, "bronze_files").select(
        "file_name",
        octet_length("file_bytes").cast("long").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
    )
    return bronze.preview_landing(
        read_table(spark, folder, "order_archives"), existing_files
    )


def ingest_audit_log(
    spark: SparkSession, folder: str, run_time: datetime = REHEARSAL_TIME
) -> DataFrame:
    """Return the audit record for each source, covering its archives and their CSV files."""
    audit_table = Warehouse.scratch(spark).table("source_audit")
    return bronze.audit_sources(
        read_table(spark, folder, "order_archives"), audit_table, run_time
    )


def bronze_csv_scan(spark: SparkSession, folder: str, header: bool = True) -> DataFrame:
    """Read all Bronze CSV files as typed order lines, each with its source file name."""
    return read_order_files(spark, raw.bronze_folder(spark, folder), header).drop(
        "exported_ts"
    )


def silver_load(
    spark: SparkSession, folder: str, run_time: datetime = REHEARSAL_TIME
) -> DataFrame:
    """Upsert the Bronze CSV files into Silver and return the resulting table."""
    table = Warehouse.scratch(spark, folder, "silver_orders").silver
    silver.load_silver(spark, raw.bronze_folder(spark, folder), table.name, run_time)
    return table.read_by_name()


def silver_first_load(
    spark: SparkSession,
    folder: str,
    run_time: datetime = REHEARSAL_TIME,
    cutoff: date = AUDIT_CUTOFF,
) -> DataFrame:
    """Load the typed order lines into a new Silver table and return it."""
    table = Warehouse.scratch(spark).silver
    silver.merge_lines(raw.read_delivered_lines(spark, folder), table, run_time, cutoff)
    return table.read_by_name()


def silver_upsert(
    spark: SparkSession, folder: str, run_time: datetime = REHEARSAL_TIME
) -> DataFrame:
    """Upsert the typed order lines into Silver and return the resulting table."""
    table = Warehouse.scratch(spark, folder, "silver_orders").silver
    silver.merge_lines(raw.read_delivered_lines(spark, folder), table, run_time)
    return table.read_by_name()


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver into Gold and return the facts joined to their dimensions' natural keys."""
    tables = Warehouse.scratch(spark, folder, *_GOLD_TABLES).gold
    gold.load_gold(spark, table_location(spark, folder, "silver_orders"), tables)
    return SalesModel.stored(tables).facts_with(_NATURAL_KEYS)


def gold_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new star schema from Silver and return the facts with all dimension attributes."""
    tables = Warehouse.scratch(spark).gold
    gold.load_gold(spark, table_location(spark, folder, "silver_orders"), tables)
    return SalesModel.stored(tables).wide()


def date_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Silver's order dates into the date dimension and return it."""
    dates = Warehouse.scratch(spark, folder, "gold_dates").gold.dates
    gold.load_dates(read_table(spark, folder, "silver_orders"), dates)
    return dates.read()


def _with_stored_id(after: DataFrame, before: DataFrame, id_column: str) -> DataFrame:
    stored_ids = before.select(id_column, col(id_column).alias("stored_id"))
    attributes = after.drop(id_column).columns
    return after.join(stored_ids, id_column, "left").select(
        *attributes, id_column, "stored_id"
    )


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new customers from Silver and return the dimension; stored_id is null for new rows."""
    customers = Warehouse.scratch(spark, folder, "gold_customers").gold.customers
    before = customers.read()
    gold.load_customers(read_table(spark, folder, "silver_orders"), customers)
    return _with_stored_id(customers.read(), before, "customer_id")


def product_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new products from Silver and return the dimension; stored_id is null for new rows."""
    products = Warehouse.scratch(spark, folder, "gold_products").gold.products
    before = products.read()
    gold.load_products(read_table(spark, folder, "silver_orders"), products)
    return _with_stored_id(products.read(), before, "product_id")


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Silver into the fact table using the existing dimensions and return the facts."""
    tables = Warehouse.scratch(spark, folder, *_GOLD_TABLES).gold
    gold.load_facts(read_table(spark, folder, "silver_orders"), tables)
    count_facts(tables.facts)
    return tables.facts.read()


def date_key_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill date_key on dated facts and return all facts with the date dimension's month."""
    tables = Warehouse.scratch(spark, folder, "gold_dates", "gold_facts").gold
    gold.backfill_date_keys(tables)
    return SalesModel.stored(tables).facts_with(["yyyymm"])


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archives into an empty warehouse and return the facts with their natural keys."""
    warehouse = Warehouse.scratch(spark)
    archive_folder = raw.restore_archives(spark, folder)
    loads.load_warehouse(
        spark, archive_folder, warehouse.root, REHEARSAL_TIME, warehouse.database
    )
    return SalesModel.stored(warehouse.gold).facts_with(_NATURAL_KEYS)


def warehouse_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load all Bronze files, then only those the archives add or replace, and return the facts."""
    warehouse = Warehouse.scratch(spark)
    write_files(read_table(spark, folder, "bronze_files"), warehouse.bronze_folder)
    loads.load_changed_files(warehouse)
    archive_folder = raw.restore_archives(spark, folder)
    bronze.load_bronze(
        spark, archive_folder, warehouse.bronze_folder, warehouse.database
    )
    loads.load_changed_files(warehouse)
    return SalesModel.stored(warehouse.gold).facts_with(_NATURAL_KEYS)


def warehouse_incremental_loads(
    spark: SparkSession, folder: str, split_years: tuple[int, ...] = (2020, 2021)
) -> DataFrame:
    """Load the order lines into an empty warehouse by export period and return the load log.

    Each year in `split_years` starts a new delivery, so two years produce three loads.
    """
    warehouse = Warehouse.scratch(spark)
    lines = raw.read_delivered_lines(spark, folder)
    boundaries = [
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in sorted(split_years)
    ]
    for index, (start, end) in enumerate(
        zip([None, *boundaries], [*boundaries, None], strict=True)
    ):
        delivery = lines.filter(col("exported_ts") >= start) if start else lines
        delivery = delivery.filter(col("exported_ts") < end) if end else delivery
        run_time = REHEARSAL_TIME + timedelta(days=index)
        loads.load_delivery(warehouse, delivery, run_time, only_changed=True)
    return warehouse.table("load_log").read().drop("run_time", "silver_rows")


def warehouse_reload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines twice and return per-table change counts for the second load."""
    warehouse = Warehouse.scratch(spark)
    lines = raw.read_delivered_lines(spark, folder)
    loads.load_delivery(warehouse, lines, REHEARSAL_TIME)
    return loads.check_reload_idempotency(
        warehouse, lines, REHEARSAL_TIME + timedelta(days=1)
    )


def warehouse_validated_load(
    spark: SparkSession,
    folder: str,
    header: bool = False,
    cutoff: date = date(2020, 1, 1),
) -> DataFrame:
    """Load only valid lines into an empty warehouse and return a summary for each Bronze file."""
    bronze_folder = raw.bronze_folder(spark, folder)
    return validated.load_validated(
        Warehouse.scratch(spark), bronze_folder, REHEARSAL_TIME, cutoff, header
    )


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair Silver, facts, products and dates, and summarize the rows removed and corrected."""
    warehouse = Warehouse.scratch(spark, folder, *repair.REPAIRED_TABLES)
    return repair.repair_warehouse(warehouse, REHEARSAL_TIME)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each delivered order line with its validity period."""
    table = Warehouse.scratch(spark).table(history.HISTORY_TABLE)
    return history.write_history(raw.read_delivered_lines(spark, folder), table)


class _SimulatedFailure(Exception):
    """Raised to abort the first load attempt in `warehouse_restart`."""


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure before the facts are written, rerun the load and return monthly totals.

    The retry relies only on the state persisted in the warehouse's root folder.
    """

    def simulate_failure() -> None:
        raise _SimulatedFailure

    lines = raw.read_delivered_lines(spark, folder)
    interrupted = Warehouse.scratch(spark, folder, "silver_orders", *_GOLD_TABLES)
    with suppress(_SimulatedFailure):
        loads.load_delivery(
            interrupted,
            lines,
            REHEARSAL_TIME,
            name="drill",
            before_facts=simulate_failure,
        )

    restarted = Warehouse(spark, interrupted.root, interrupted.database)
    loads.load_delivery(restarted, lines, name="drill")
    facts_by_month = restarted.gold.facts.read().groupBy(
        month_key("order_date").alias("yyyymm")
    )
    return facts_by_month.agg(count("*").alias("fact_rows"), units(), revenue())
