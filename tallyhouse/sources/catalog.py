"""Register stored tables in the Spark catalog so they can be queried by name in SQL.

Tables are registered as external, so altering or dropping one never modifies its data files.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.sources.storage import Folder

# Partition column that identifies each of a table's shard folders in the catalog.
SHARD_COLUMN = "shard"


def sql_text(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the location URI of a database in the catalog."""
    return Folder(spark, unquote(spark.catalog.getDatabase(database).locationUri)).uri


def _columns_to_ddl(columns: list[StructField]) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in columns
    )


class CatalogEntry:
    """The catalog entry for `database.table`, which may not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self._name)

    def properties(self) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table does not exist."""
        if not self.exists():
            return {}
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        pairs = ", ".join(
            f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({pairs})")

    def point_at_file(self, schema: StructType, location: str) -> None:
        """Register a Parquet file as an unpartitioned table, since a partition cannot be a file."""
        self._create(schema.fields, f"LOCATION {sql_text(location)}")

    def point_at_folders(
        self,
        schema: StructType,
        location: str,
        folders: Mapping[int, str],
        registered: Mapping[int, str],
    ) -> None:
        """Sync partitions with the shard folders, skipping locations already `registered`."""
        columns = self._spark.table(self._name).columns if self.exists() else []
        existing_shards = set()
        if SHARD_COLUMN in columns:
            if new_columns := [
                column for column in schema if column.name not in columns
            ]:
                self._alter(f"ADD COLUMNS ({_columns_to_ddl(new_columns)})")
            partitions = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
            existing_shards = {
                int(spec.removeprefix(f"{SHARD_COLUMN}=")) for (spec,) in partitions
            }
        else:
            self._create(
                schema.fields,
                f"PARTITIONED BY ({SHARD_COLUMN} int) LOCATION {sql_text(location)}",
            )

        new_specs = []
        for shard, folder in folders.items():
            if shard not in existing_shards:
                new_specs.append(
                    f"PARTITION ({SHARD_COLUMN} = {shard}) LOCATION {sql_text(folder)}"
                )
            elif folder != registered.get(shard):
                self._alter(
                    f"PARTITION ({SHARD_COLUMN} = {shard}) SET LOCATION {sql_text(folder)}"
                )
        if stale_specs := [
            f"PARTITION ({SHARD_COLUMN} = {shard})"
            for shard in existing_shards - set(folders)
        ]:
            self._alter(f"DROP {', '.join(stale_specs)}")
        if new_specs:
            self._alter(f"ADD {' '.join(new_specs)}")

    def _create(self, columns: list[StructField], table_clauses: str) -> None:
        sql = self._spark.sql
        if (
            self.exists()
            and self._spark.catalog.getTable(self._name).tableType == "EXTERNAL"
        ):
            sql(f"DROP TABLE {self._name}")
        sql(
            f"CREATE TABLE {self._name} ({_columns_to_ddl(columns)}) USING parquet {table_clauses}"
        )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")
