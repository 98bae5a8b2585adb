"""Access raw source data, stored as files in a warehouse root or as table rows in an export."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.archives import to_file_rows
from tallyhouse.sources.files import write_files
from tallyhouse.sources.order_csv import read_order_files
from tallyhouse.sources.storage import Folder, ScratchFolder
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import BRONZE


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed source order lines without cleaning or deduplicating them."""
    if Folder(spark, folder).has(BRONZE):
        return read_order_files(spark, f"{folder}/{BRONZE}")
    return read_table(spark, folder, "order_lines")


def bronze_folder(spark: SparkSession, folder: str) -> str:
    """Return the path to the Bronze files, restoring them from an export if needed."""
    if Folder(spark, folder).has(BRONZE):
        return f"{folder}/{BRONZE}"
    return restore_bronze_files(spark, folder)


def restore_bronze_files(spark: SparkSession, export_path: str) -> str:
    """Write an export's bronze_files as files in a new scratch folder and return its URI."""
    return _restore_files(read_table(spark, export_path, "bronze_files"), BRONZE)


def restore_archives(spark: SparkSession, export_path: str) -> str:
    """Write an export's order_archives as ZIP files in a new scratch folder and return its URI."""
    return _restore_files(
        to_file_rows(read_table(spark, export_path, "order_archives")), "archives"
    )


def _restore_files(files: DataFrame, prefix: str) -> str:
    target_uri = ScratchFolder(files.sparkSession, prefix).uri
    write_files(files, target_uri)
    return target_uri
