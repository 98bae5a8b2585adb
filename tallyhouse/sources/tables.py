"""Versioned Parquet tables with atomic commits.

Spark cannot merge into Parquet, and overwriting a table in place loses data if the job fails
midway. Each write therefore goes to a new folder and is committed by a numbered manifest listing
the table's folders. Readers see the previous version until the new manifest exists.
Files are never rewritten or deleted. Each table supports one writer at a time.

Large tables are partitioned into shards, so that a merge rewrites only the affected shards.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.catalog import SHARD_COLUMN, CatalogEntry, get_database_location
from tallyhouse.sources.storage import Folder

# Sentinel shard ID for a folder that may contain rows from any shard.
_UNSHARDED = -1
# Up to this many shards, each task writes its own file per shard to avoid a shuffle.
_FEW_SHARDS = 8
# Compact appended folders at this threshold to limit the number of small files.
_MOST_APPENDS = 64


def create_literal_df(
    spark: SparkSession, schema: StructType, *rows: dict
) -> DataFrame:
    """Create a small local relation. If it is empty, the optimizer can eliminate joins with it."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Version:
    """A table snapshot mapping shard IDs to folders. Version 0 means the table does not exist."""

    number: int = 0
    schema: StructType | None = None
    folders: dict[int, str] = field(default_factory=dict)

    @staticmethod
    def note_name(number: int) -> str:
        return f"_version-{number:010d}.json"

    @classmethod
    def latest(cls, table_dir: Folder) -> "Version":
        """Load the latest manifest, using binary search since version numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not table_dir.has(cls.note_name(number))

        if not table_dir.exists():
            return cls()
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not number:
            return cls()
        manifest = json.loads(table_dir.read_note(cls.note_name(number)))
        folders = {
            int(shard_id): table_dir.uri + folder if folder.startswith("/") else folder
            for shard_id, folder in manifest["folders"].items()
        }
        return cls(number, StructType.fromJson(manifest["schema"]), folders)

    def save(self, table_dir: Folder) -> None:
        """Write the manifest. Paths inside the table are relative, so the table can be moved."""
        folders = {
            key: (
                path.removeprefix(table_dir.uri)
                if path.startswith(f"{table_dir.uri}/")
                else path
            )
            for key, path in self.folders.items()
        }
        manifest = {"schema": self.schema.jsonValue(), "folders": folders}
        table_dir.write_note(self.note_name(self.number), json.dumps(manifest))


def _read(spark: SparkSession, schema: StructType, folders: Iterable[str]) -> DataFrame:
    folders = list(folders)
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_literal_df(spark, schema)
    )


def _collect_shard_ids(rows: DataFrame, shard_expr: Column) -> set[int]:
    return {shard_id for (shard_id,) in rows.select(shard_expr).distinct().collect()}


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a warehouse table or plain Parquet by path, bypassing the catalog."""
    version = Version.latest(Folder(spark, location))
    return _read(
        spark, schema, version.folders.values() if version.number else [location]
    )


def table_location(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path in a warehouse root or an export of `NAME.parquet` files."""
    return (
        f"{folder}/{name}"
        if Folder(spark, folder).has(name)
        else f"{folder}/{name}.parquet"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables from a warehouse root or an export."""
    return read_location(
        spark, table_location(spark, folder, name), schemas.TABLE_SCHEMAS[name]
    )


class Table:
    """A table named `database.table` in the catalog and stored in its database's folder."""

    def __init__(self, spark: SparkSession, name: str):
        database, _, self.short_name = name.rpartition(".")
        database = database or spark.catalog.currentDatabase()
        self.spark = spark
        self.name = f"{database}.{self.short_name}"
        self._home = Folder(
            spark, f"{get_database_location(spark, database)}/{self.short_name}"
        )
        self.location = self._home.uri
        self.entry = CatalogEntry(spark, self.name)

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of the catalog."""
        return self._home.has(Version.note_name(1))

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result.

        A missing table raises an error, unless `if_missing` provides a schema for an empty result.
        """
        version = Version.latest(self._home)
        if not (version.schema or if_missing):
            raise FileNotFoundError(
                f"table {self.name} is not stored at {self.location}"
            )
        return _read(self.spark, version.schema or if_missing, version.folders.values())

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, as SQL users do."""
        return self.spark.table(self.name).drop(SHARD_COLUMN)

    def adopt(self, location: str, schema: StructType) -> None:
        """Shallow-clone another table or plain Parquet, without copying or modifying its data."""
        if self._base().number:
            raise FileExistsError(f"table {self.name} already exists")
        source = Folder(self.spark, location)
        if not (source.exists() or source.is_file()):
            raise FileNotFoundError(source.uri)
        if (source_version := Version.latest(source)).number:
            self._publish(Version(), source_version.schema, source_version.folders)
        else:
            self._publish(Version(), schema, {_UNSHARDED: source.uri})

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        base = self._base()
        self._publish(base, rows.schema, {_UNSHARDED: self._write(rows)})

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored.

        Reusing the latest `batch_id` overwrites that batch, making stream replays idempotent.
        Do not mix appends with and without a `batch_id` on one table. Existing rows are
        periodically compacted into one folder, at which point `condense` may drop obsolete ones.
        """
        base = self._base()
        schema = base.schema or rows.schema
        shard_id = (
            max(base.folders, default=_UNSHARDED) + 1 if batch_id is None else batch_id
        )
        existing = {
            key: folder for key, folder in base.folders.items() if key != shard_id
        }
        if len(existing) >= _MOST_APPENDS or self._is_lone_file(base):
            existing_df = _read(self.spark, schema, existing.values())
            existing = {
                _UNSHARDED: self._write(
                    condense(existing_df) if condense else existing_df
                )
            }
        new_folder = self._write(rows.to(schema))
        self._publish(base, schema, existing | {shard_id: new_folder})
        return _read(self.spark, schema, [new_folder])

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        shard_expr: Column,
        shard_ids: Collection[int] | None = None,
        is_gathered: bool = False,
        if_missing: StructType | None = None,
    ) -> DataFrame:
        """Rewrite the affected shards as `merge_fn(existing_df, batch_df)` and return their rows.

        `shard_expr` maps each row to one of a bounded set of non-negative IDs. It must depend only
        on the merge key and stay the same for the life of the table. Pass the batch's `shard_ids`,
        if known, to skip a scan. Set `is_gathered` to skip a shuffle if the merged result is
        already partitioned by shard. A new table uses the `if_missing` schema, or else the batch's.
        """
        base = self._base()
        schema = base.schema or if_missing or batch_df.schema
        affected = (
            _collect_shard_ids(batch_df, shard_expr)
            if shard_ids is None
            else set(shard_ids)
        )
        if _UNSHARDED in base.folders:
            affected |= _collect_shard_ids(self.read(), shard_expr) | set(base.folders)
        unaffected = {
            key: folder for key, folder in base.folders.items() if key not in affected
        }
        affected_folders = [
            folder for key, folder in base.folders.items() if key in affected
        ]

        merged_df = merge_fn(_read(self.spark, schema, affected_folders), batch_df)
        merged_df = merged_df.to(schema.toNullable()).withColumn(
            SHARD_COLUMN, shard_expr
        )
        if len(affected) > _FEW_SHARDS and not is_gathered:
            merged_df = merged_df.hint("rebalance", SHARD_COLUMN)
        output_path = self._write(merged_df, SHARD_COLUMN)
        shard_dirs = Folder(self.spark, output_path).names(f"{SHARD_COLUMN}=*")
        written = {
            int(name.partition("=")[2]): f"{output_path}/{name}" for name in shard_dirs
        }
        if written.keys() & unaffected.keys():
            raise RuntimeError(
                f"the batch for {self.name} changed while it was being merged"
            )
        self._publish(base, schema, unaffected | written)
        return _read(self.spark, schema, written.values())

    def add_missing_columns(self, target_schema: StructType) -> list[str]:
        """Add missing columns, matched case-insensitively, and return their names.

        This is a metadata-only change: existing rows read as null in the new columns.
        """
        base = Version.latest(self._home)
        if not base.number:
            return []
        existing_names = {name.lower() for name in base.schema.names}
        missing = [
            column
            for column in target_schema
            if column.name.lower() not in existing_names
        ]
        if missing:
            self._publish(base, StructType(base.schema.fields + missing), base.folders)
        return [column.name for column in missing]

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer uses, for a retention job to remove between loads."""
        active_folders = set(Version.latest(self._home).folders.values())
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        all_folders = set()
        for name in self._home.names("load-*"):
            load_dir = Folder(self.spark, f"{self.location}/{name}")
            shards = (
                load_dir.names(f"{SHARD_COLUMN}=*")
                if load_dir.uri in active_parents
                else []
            )
            all_folders |= {f"{load_dir.uri}/{shard}" for shard in shards} or {
                load_dir.uri
            }
        return sorted(all_folders - active_folders)

    def register(self) -> None:
        """Register the stored table in the catalog, e.g. for a new session or metastore."""
        if not self.exists():
            raise FileNotFoundError(
                f"table {self.name} is not stored at {self.location}"
            )
        self._register(Version.latest(self._home), Version())

    def _is_lone_file(self, version: Version) -> bool:
        location = version.folders.get(_UNSHARDED)
        return bool(location) and Folder(self.spark, location).is_file()

    def _base(self) -> Version:
        """Return the base version for a commit. Raise if a new table's name or folder is in use."""
        base = Version.latest(self._home)
        if not base.number:
            others = [
                name
                for name in self._home.names("*")
                if not name.startswith(("load-", "_"))
            ]
            if others or self.entry.exists():
                raise FileExistsError(
                    f"{self.name} is in use; adopt its data under another name"
                )
        return base

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        output_path = f"{self.location}/load-{uuid4().hex}"
        rows.write.parquet(output_path, partitionBy=list(partition_by) or None)
        return output_path

    def _publish(
        self, base: Version, schema: StructType, folders: dict[int, str]
    ) -> None:
        version = Version(base.number + 1, schema.toNullable(), folders)
        version.save(self._home)
        self._register(version, base)

    def _register(self, version: Version, base: Version) -> None:
        """Sync the catalog to `version`, from `base` or any state left by an interrupted commit."""
        if self._is_lone_file(version):
            self.entry.point_at_file(version.schema, version.folders[_UNSHARDED])
            return
        is_at_base = base.number and self.entry.properties().get("version") == str(
            base.number
        )
        known_folders = base.folders if is_at_base else {}
        self.entry.point_at_folders(
            version.schema, self.location, version.folders, known_folders
        )
        self.entry.set_properties({"version": str(version.number)})
