"""Loads that span multiple layers. Each is safe to rerun, which also completes an interrupted load."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import AUDIT_CUTOFF, utc_run_time
from tallyhouse.lines import filter_modified_since
from tallyhouse.operators.compare import compare_snapshots
from tallyhouse.operators.joins import union_by_name, anti_join
from tallyhouse.plans.bronze import BronzeReport, load_bronze
from tallyhouse.plans.gold import GoldReport, load_gold
from tallyhouse.plans.silver import SilverReport, merge_lines
from tallyhouse.quality.gate import QualityGateError, record_checks
from tallyhouse.schemas import AMOUNT_TOTAL, INSTANT, INT, LONG, TEXT, build_schema
from tallyhouse.sources.files import read_file_metadata
from tallyhouse.sources.order_csv import CSV_GLOB, read_order_files
from tallyhouse.sources.storage import staged
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# One row per completed load: what it read and changed, and each layer's row counts afterwards.
LOAD_LOG_SCHEMA = build_schema(
    load_number=INT,
    run_time=INSTANT,
    lines_read=LONG,
    keys_inserted=LONG,
    keys_updated=LONG,
    silver_rows=LONG,
    customer_rows=LONG,
    product_rows=LONG,
    date_rows=LONG,
    fact_rows=LONG,
    revenue=AMOUNT_TOTAL,
)
# One row per named delivery merged into Silver, with the counts from its SilverReport.
_SILVER_COUNTS_SCHEMA = build_schema(
    rows_read=LONG,
    rows_kept=LONG,
    rows_removed=LONG,
    keys_inserted=LONG,
    keys_updated=LONG,
    rows_stored=LONG,
)
MERGED_DELIVERIES_SCHEMA = build_schema(
    _SILVER_COUNTS_SCHEMA, delivery_name=TEXT, run_time=INSTANT
)
# Bronze file metadata as of the last completed file load.
_FILE_STATE_SCHEMA = build_schema(uri_name=TEXT, length=LONG, modificationTime=INSTANT)
LOADED_FILES_SCHEMA = build_schema(_FILE_STATE_SCHEMA, run_time=INSTANT)


@dataclass(frozen=True)
class LoadReport:
    """Results for each layer that a load processed."""

    silver: SilverReport
    gold: GoldReport
    bronze: BronzeReport | None = None


def load_warehouse(
    spark: SparkSession,
    archive_folder: str,
    root: str,
    run_time: datetime | None = None,
    database: str | None = None,
    allowed_violations: int | None = None,
    cutoff: date = AUDIT_CUTOFF,
    header: bool = True,
) -> LoadReport:
    """Run all layers in order, from a folder of ZIP archives to a queryable star schema.

    Null and duplicate key checks run between layers and are recorded in quality_checks. They only
    raise `QualityGateError` if `allowed_violations` is set and Silver exceeds it. Orders dated
    before `cutoff` are flagged, and `header` indicates whether the files have a header row.
    """
    run_time = utc_run_time(run_time)
    warehouse = Warehouse(spark, root, database)
    bronze_folder = warehouse.bronze_folder
    bronze_report = load_bronze(
        spark, archive_folder, bronze_folder, warehouse.database, run_time
    )
    with staged(_list_bronze_files(warehouse)) as listing:
        report = _load_files(
            warehouse, listing, run_time, allowed_violations, cutoff, header
        )
    return replace(report, bronze=bronze_report)


def load_changed_files(
    warehouse: Warehouse,
    allowed_violations: int | None = None,
    cutoff: date = AUDIT_CUTOFF,
    header: bool = True,
) -> LoadReport | None:
    """Run the Silver and Gold steps of `load_warehouse` for new or replaced Bronze files only.

    A file is skipped only if the last load recorded the same name, size and modification time, so
    a copied file with an old timestamp is still picked up. As in a full load, an existing line is
    kept if it came from a file whose name sorts later. Returns None if there is nothing to load.
    """
    loaded_files = warehouse.table("loaded_files").read(LOADED_FILES_SCHEMA)
    last_run = _collect_single_row(loaded_files.agg(F.max("run_time").alias("last")))[
        "last"
    ]
    settings = allowed_violations, cutoff, header
    with staged(_list_bronze_files(warehouse)) as listing:
        if last_run is None:
            return _load_files(warehouse, listing, utc_run_time(), *settings)
        # Safe to collect: Spark already holds the full file listing on the driver to plan a scan.
        changed_files = (
            anti_join(listing, loaded_files, _FILE_STATE_SCHEMA.names)
            .select("uri_name")
            .collect()
        )
        if not changed_files:
            return None
        changed_since = last_run + timedelta.resolution
        run_time = max(utc_run_time(), changed_since)
        file_names = [name for (name,) in changed_files]
        return _load_files(
            warehouse, listing, run_time, *settings, file_names, changed_since
        )


def _list_bronze_files(warehouse: Warehouse) -> DataFrame:
    files = read_file_metadata(warehouse.spark.read, warehouse.bronze_folder, CSV_GLOB)
    return files.select(_FILE_STATE_SCHEMA.names)


def _load_files(
    warehouse: Warehouse,
    listing: DataFrame,
    run_time: datetime,
    allowed_violations: int | None,
    cutoff: date,
    header: bool,
    file_names: list[str] | None = None,
    changed_since: datetime | None = None,
) -> LoadReport:
    """Load Bronze files into Silver and Gold, with checks before each, and record them as loaded.

    `listing` is captured before any file is read, so a file modified mid-load is reread next time.
    """
    spark = warehouse.spark
    checks_table = warehouse.table("quality_checks")
    with staged(
        read_order_files(spark, warehouse.bronze_folder, header, file_names)
    ) as lines:
        record_checks(lines, checks_table, "bronze", run_time)
        silver_report = merge_lines(
            lines, warehouse.silver, run_time, cutoff, file_names is not None
        )

    orders = filter_modified_since(warehouse.silver.read(), changed_since)
    passed = record_checks(
        orders, checks_table, "silver", run_time, allowed_violations or 0, cutoff
    )
    if not passed and allowed_violations is not None:
        raise QualityGateError(
            f"Gold was not loaded; the failed checks are in {checks_table.name}"
        )
    gold_report = load_gold(
        spark, warehouse.silver.location, warehouse.gold, changed_since
    )
    warehouse.table("loaded_files").replace(
        listing.withColumn("run_time", lit(run_time))
    )
    return _log_load(warehouse, run_time, LoadReport(silver_report, gold_report))


def _collect_single_row(df: DataFrame) -> dict | None:
    """Collect a single-row result as a dict with timezone-aware timestamps, or None if empty."""
    return next(iter(df.toArrow().to_pylist()), None)


def load_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime | None = None,
    only_changed: bool = False,
    name: str | None = None,
    before_facts: Callable[[], None] | None = None,
    cutoff: date = AUDIT_CUTOFF,
) -> LoadReport:
    """Load one delivery of typed order lines into Silver and Gold.

    By default all of Silver is loaded into Gold, which also catches up on earlier loads. With
    `only_changed`, only this delivery's rows are, which is enough while the layers are in sync.

    A delivery with a `name` is merged into Silver only once. A retry, for example after a failure,
    skips to Gold and reuses the run time and counts of the first attempt.
    """
    run_time = utc_run_time(run_time)
    if name is None:
        silver_report = merge_lines(lines, warehouse.silver, run_time, cutoff)
    else:
        silver_report, run_time = _merge_once(warehouse, name, lines, run_time, cutoff)
    gold_report = load_gold(
        warehouse.spark,
        warehouse.silver.location,
        warehouse.gold,
        changed_since=run_time if only_changed else None,
        before_facts=before_facts,
    )
    return _log_load(warehouse, run_time, LoadReport(silver_report, gold_report))


def _merge_once(
    warehouse: Warehouse, name: str, lines: DataFrame, run_time: datetime, cutoff: date
) -> tuple[SilverReport, datetime]:
    merged_deliveries = warehouse.table("merged_deliveries")
    matches = merged_deliveries.read(MERGED_DELIVERIES_SCHEMA).filter(
        col("delivery_name") == name
    )
    if previous_merge := _collect_single_row(matches):
        log.info(
            "silver: delivery %s was merged at %s", name, previous_merge["run_time"]
        )
        counts = {
            column: previous_merge[column] for column in _SILVER_COUNTS_SCHEMA.names
        }
        return SilverReport(**counts), utc_run_time(previous_merge["run_time"])

    report = merge_lines(lines, warehouse.silver, run_time, cutoff)
    record = vars(report) | {"delivery_name": name, "run_time": run_time}
    merged_deliveries.append(
        create_literal_df(warehouse.spark, MERGED_DELIVERIES_SCHEMA, record)
    )
    return report, run_time


def load_gold_if_valid(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    allowed_violations: int = 0,
    cutoff: date = AUDIT_CUTOFF,
) -> GoldReport | None:
    """Run quality checks on Silver, record the results, and load Gold only if they all pass."""
    orders = warehouse.silver.read()
    checks_table = warehouse.table("quality_checks")
    if not record_checks(
        orders, checks_table, "silver", run_time, allowed_violations, cutoff
    ):
        log.warning("gold: not loaded; the failed checks are in %s", checks_table.name)
        return None
    return load_gold(warehouse.spark, warehouse.silver.location, warehouse.gold)


def check_reload_idempotency(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime | None = None,
    cutoff: date = AUDIT_CUTOFF,
) -> DataFrame:
    """Reload a previously loaded delivery and count the changed rows in each table.

    If the load is idempotent, no rows are added or removed and only Silver's modified_ts changes.
    """
    gold = warehouse.gold
    tables = {
        "silver": warehouse.silver,
        "facts": gold.facts,
        "customers": gold.customers,
        "products": gold.products,
        "dates": gold.dates,
    }
    snapshots = {name: table.read() for name, table in tables.items()}
    load_delivery(warehouse, lines, run_time, cutoff=cutoff)
    changes = union_by_name(
        compare_snapshots(
            snapshots[name], table.read(), ["modified_ts"], "sales_order_number"
        ).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return changes.withColumnRenamed("rows_restamped", "rows_retimed")


def _log_load(
    warehouse: Warehouse, run_time: datetime, report: LoadReport
) -> LoadReport:
    load_log = warehouse.table("load_log")
    entry = {
        "load_number": (load_log.read().count() if load_log.exists() else 0) + 1,
        "run_time": run_time,
        "lines_read": report.silver.rows_read,
        "keys_inserted": report.silver.keys_inserted,
        "keys_updated": report.silver.keys_updated,
        "silver_rows": report.silver.rows_stored,
        "customer_rows": report.gold.customer_rows,
        "product_rows": report.gold.product_rows,
        "date_rows": report.gold.date_rows,
        "fact_rows": report.gold.facts.rows,
        "revenue": report.gold.facts.revenue,
    }
    load_log.append(create_literal_df(warehouse.spark, LOAD_LOG_SCHEMA, entry))
    return report
