"""Queries that replay warehouse or export tables through each stream and return the final result.

The input arrives in several batches and in no particular order. All output goes to a scratch
warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bronze import INVENTORY_SCHEMA
from tallyhouse.schemas import SILVER_ORDERS
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources.archives import to_file_rows
from tallyhouse.sources.files import checksum_files
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import layers, monitors
from tallyhouse.streaming.replay import replay_files, replay_table


def stream_archives_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all archives and return each Bronze file's source archive, size and checksum."""
    warehouse = Warehouse.scratch(spark)
    archives_df = to_file_rows(read_table(spark, folder, "order_archives"))
    replay_files(
        archives_df, lambda input_path: layers.archives_to_bronze(input_path, warehouse)
    )
    lineage_df = (
        warehouse.table("bronze_inventory")
        .read(INVENTORY_SCHEMA)
        .select("file_name", "archive_id")
    )
    return lineage_df.join(
        checksum_files(spark, warehouse.bronze_folder), "file_name", "right"
    )


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all Bronze files and return the Silver table."""
    warehouse = Warehouse.scratch(spark)
    files_df = read_table(spark, folder, "bronze_files")
    replay_files(
        files_df, lambda input_path: layers.bronze_to_silver(input_path, warehouse)
    )
    return warehouse.silver.read(SILVER_ORDERS)


def stream_silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all Silver rows and return the facts with their natural keys."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(layers.silver_to_gold, warehouse=warehouse)
    replay_table(spark, folder, "silver_orders", start_query)
    return SalesModel.stored(warehouse.gold).facts_with(
        ["customer_name", "email", "item"]
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all order lines and return daily line counts, revenue and units."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(monitors.track_daily_revenue, warehouse=warehouse)
    replay_table(spark, folder, "order_lines", start_query)
    return warehouse.table("daily_revenue").read(monitors.DAILY_REVENUE_SCHEMA)


def stream_delivery_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all order lines and return null and late-arriving line counts per export date."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(monitors.track_deliveries, warehouse=warehouse)
    replay_table(spark, folder, "order_lines", start_query)
    return warehouse.table("delivery_monitor").read(monitors.DELIVERY_MONITOR_SCHEMA)


def stream_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all order lines and return each customer's order count and first and last purchase."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(monitors.track_customers, warehouse=warehouse)
    replay_table(spark, folder, "order_lines", start_query)
    return monitors.customer_activity(warehouse)
