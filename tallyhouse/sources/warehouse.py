"""Storage layout of the warehouse layers and sharding of the large tables."""

import hashlib
from contextlib import suppress
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract,
    when,
)

from tallyhouse import schemas
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import SHARD_COLUMN, get_database_location, sql_text
from tallyhouse.sources.storage import Folder, ScratchFolder
from tallyhouse.sources.tables import Table, table_location

# The subfolder of a warehouse root that holds the Bronze files.
BRONZE = "bronze"

# By default, order numbers within the smallest shards differ only in this many trailing digits.
SHARD_DIGITS = 4
_LAYOUT_METADATA_FILE = "_shard_digits"
_LEADING_DIGITS = 4
_MAX_DIGITS = 20


def _read_shard_digits(root: Folder) -> int | None:
    if root.has(_LAYOUT_METADATA_FILE):
        return int(root.read_note(_LAYOUT_METADATA_FILE))
    if root.count(f"*/load-*/{SHARD_COLUMN}=*"):
        raise RuntimeError(
            f"the shards of {root.uri} have an unknown layout; load it anew"
        )
    return None


def _get_or_init_shard_digits(root: Folder, requested_digits: int | None = None) -> int:
    """Return the shard width in digits, which is persisted on first use and cannot be changed."""
    digits = _read_shard_digits(root) or requested_digits or SHARD_DIGITS
    if requested_digits not in (None, digits):
        raise ValueError(
            f"the shards of {root.uri} span {digits} digits, not {requested_digits}"
        )
    if not root.has(_LAYOUT_METADATA_FILE):
        with suppress(FileExistsError):
            root.write_note(_LAYOUT_METADATA_FILE, str(digits))
    return digits


def order_shard(table: Table) -> Column:
    """Build the shard ID expression that range-partitions lines by order number (0 if missing).

    The smallest ranges use the warehouse's configured width. After 10,000 of those, ranges widen
    as order numbers grow, so each spans under 0.1% of the preceding numbers and the shard count
    stays bounded.

    Order numbers increase over time, so a daily delivery affects only the latest few shards. Unlike
    the order date, the number is immutable, so a line never moves to another shard.
    """
    root = Folder(table.spark, table.location.rpartition("/")[0])
    digits = regexp_extract(
        "sales_order_number", f"[1-9][0-9]{{0,{_MAX_DIGITS - 1}}}", 0
    )
    prefix_length = length(digits) - _get_or_init_shard_digits(root)
    prefix = left(digits, least(prefix_length, lit(_LEADING_DIGITS))).try_cast("int")
    magnitude = greatest(prefix_length - _LEADING_DIGITS, lit(0))
    return when(
        prefix_length > 0, magnitude * 10**_LEADING_DIGITS + prefix
    ).otherwise(0)


class GoldTables:
    """The four tables of the star schema, resolved by name in a database."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        dates: str = "gold_dates",
        customers: str = "gold_customers",
        products: str = "gold_products",
        facts: str = "gold_facts",
    ):
        self.dates = Table(spark, f"{database}.{dates}")
        self.customers = Table(spark, f"{database}.{customers}")
        self.products = Table(spark, f"{database}.{products}")
        self.facts = Table(spark, f"{database}.{facts}")


class Warehouse:
    """A root folder with the Bronze files and all tables, registered as one catalog database.

    The default database name is derived from a hash of the root to avoid collisions. A new
    warehouse may override `shard_digits`: higher values produce fewer files, and lower values make
    small incremental loads cheaper.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        shard_digits: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.database = (
            database or f"sales_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(self.root)}"
        )
        db_location = get_database_location(spark, self.database)
        if db_location != self.root:
            raise ValueError(
                f"database {self.database} is at {db_location}, not at {self.root}"
            )
        if shard_digits:
            _get_or_init_shard_digits(Folder(spark, root), shard_digits)
        self.bronze_folder = f"{self.root}/{BRONZE}"
        self.silver = self.table("silver_orders")
        self.gold = GoldTables(spark, self.database)

    @classmethod
    def scratch(
        cls, spark: SparkSession, source: str | None = None, *tables: str
    ) -> "Warehouse":
        """Create a temporary warehouse seeded with `tables` from another warehouse or an export.

        Writes to it never modify the source.
        """
        warehouse = cls(
            spark, ScratchFolder(spark, "warehouse").uri, f"scratch_{uuid4().hex}"
        )
        if tables:
            warehouse.adopt(source, *tables)
        return warehouse

    def adopt(self, source: str, *tables: str) -> None:
        """Shallow-clone standard tables from an export or warehouse, keeping any shard layout."""
        if digits := _read_shard_digits(Folder(self.spark, source)):
            _get_or_init_shard_digits(Folder(self.spark, self.root), digits)

        def clone_table(name: str) -> None:
            self.table(name).adopt(
                table_location(self.spark, source, name), schemas.TABLE_SCHEMAS[name]
            )

        run_concurrently(self.spark, *[partial(clone_table, name) for name in tables])

    def table(self, name: str) -> Table:
        """Return a handle to a table in this warehouse. The table need not exist yet."""
        return Table(self.spark, f"{self.database}.{name}")

    def superseded_folders(self) -> list[str]:
        """List folders the tables no longer use, for a retention job to remove between loads."""
        names = filter(str.isidentifier, Folder(self.spark, self.root).names("*"))
        tables = filter(Table.exists, map(self.table, sorted(names)))
        return [folder for table in tables for folder in table.superseded_folders()]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
