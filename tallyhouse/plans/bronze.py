"""Bronze layer: extract raw CSV files from source archives into a single flat folder."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.dates import utc_run_time
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import INSTANT, INT, LONG, TEXT, build_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources import archives as zips
from tallyhouse.sources.files import is_csv_name
from tallyhouse.sources.storage import materialize, staged
from tallyhouse.sources.tables import Table, create_literal_df

log = logging.getLogger(__name__)

# Lineage of each landed file.
INVENTORY_SCHEMA = build_schema(
    file_name=TEXT,
    archive_id=LONG,
    archive_path=TEXT,
    member_position=INT,
    member_path=TEXT,
    size_bytes=LONG,
    sha256=TEXT,
)
# One record per load.
AUDIT_SCHEMA = build_schema(
    execution_time=INSTANT, source=TEXT, files_loaded=LONG, unreadable_count=LONG
)


@dataclass(frozen=True)
class BronzeReport:
    """Summary of a Bronze load. `inventory` lists all files landed so far, sorted by name."""

    execution_time: datetime
    source: str
    files_loaded: int
    unreadable_count: int
    inventory: DataFrame


def load_bronze(
    spark: SparkSession,
    archive_folder: str,
    bronze_folder: str,
    database: str = "default",
    run_time: datetime | None = None,
) -> BronzeReport:
    """Land the CSV files from all ZIP archives in a folder, overwriting files of the same name.

    The load is tracked in three tables in `database`: bronze_inventory records file lineage,
    bronze_unreadable lists archives that were skipped because they could not be read in full, and
    bronze_audit has one row per run. Rerunning the load leaves the Bronze folder unchanged.
    """
    run_time = utc_run_time(run_time)
    inventory = Table(spark, f"{database}.bronze_inventory")
    rejects = Table(spark, f"{database}.bronze_unreadable")

    with staged(
        zips.scan_contents(zips.find_archives(spark.read, archive_folder))
    ) as contents:
        unreadable = zips.unreadable_archives(contents).withColumn(
            "execution_time", lit(run_time)
        )
        files_loaded, unreadable_count = run_concurrently(
            spark,
            lambda: land_members(contents, bronze_folder, inventory),
            lambda: rejects.append(unreadable).count(),
        )

    record = {
        "execution_time": run_time,
        "source": archive_folder,
        "files_loaded": files_loaded,
        "unreadable_count": unreadable_count,
    }
    Table(spark, f"{database}.bronze_audit").append(
        create_literal_df(spark, AUDIT_SCHEMA, record)
    )
    log.info("bronze: landed %d files from %s", files_loaded, archive_folder)
    if unreadable_count:
        log.warning(
            "bronze: %d unreadable archives, see %s", unreadable_count, rejects.name
        )
    return BronzeReport(**record, inventory=inventory.read().orderBy("file_name"))


def land_members(contents: DataFrame, bronze_folder: str, inventory: Table) -> int:
    """Extract the CSV members not superseded by a new or existing file, and return their count.

    Files are written before the inventory is updated, so a load interrupted between the two steps
    can be completed by rerunning it.
    """
    incoming = zips.get_csv_members(contents).withColumn("is_arrival", lit(True))
    candidates = union_by_name([inventory.read(INVENTORY_SCHEMA), incoming])
    with staged(
        zips.deduplicate_members(candidates, desc_nulls_last("is_arrival"))
    ) as deduped:
        files_loaded = zips.extract_members(deduped.filter("is_arrival"), bronze_folder)
        inventory.replace(deduped.drop("is_arrival"))
    return files_loaded


def classify_members(archives: DataFrame) -> DataFrame:
    """Preview each member's load status: 'landed', 'superseded', 'directory' or 'not_csv'.

    An archive that cannot be read in full yields a single 'unreadable' row at position 0.
    """
    contents = materialize(zips.scan_contents(archives))
    member_key = ["archive_id", "member_position"]
    deduped = zips.deduplicate_members(zips.get_csv_members(contents))
    deduped = deduped.select(*member_key, lit(True).alias("_lands"))
    members = zips.get_readable_members(contents).join(deduped, member_key, "left")
    status = (
        when(col("member_path").endswith("/"), "directory")
        .when(~is_csv_name("member_path"), "not_csv")
        .when(col("_lands"), "landed")
        .otherwise("superseded")
    )
    return union_by_name(
        [
            members.select(
                "archive_id",
                "member_position",
                "member_path",
                col("file_name").alias("base_name"),
                "size_bytes",
                status.alias("status"),
            ),
            zips.unreadable_archives(contents).select(
                "archive_id",
                lit(zips.ARCHIVE_ROW).alias("member_position"),
                lit("unreadable").alias("status"),
            ),
        ]
    )


def preview_landing(archives: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Dry-run a load, classifying each file as 'new', 'overwritten', 'identical' or 'untouched'.

    `stored_files` has the file_name, size_bytes and sha256 of the files currently in Bronze. Files
    are not versioned, so the current contents of 'overwritten' files would be lost.
    """
    deduped = zips.deduplicate_members(
        zips.get_csv_members(materialize(zips.scan_contents(archives)))
    )
    metadata_cols = ("file_name", "size_bytes", "sha256")
    incoming = deduped.select(*metadata_cols, "archive_id")
    incoming = incoming.toDF("file_name", "new_bytes", "new", "archive_id")
    existing = stored_files.select(*metadata_cols).toDF(
        "file_name", "stored_bytes", "old"
    )
    change_type = (
        when(isnull("old"), "new")
        .when(isnull("new"), "untouched")
        .when(col("old") == col("new"), "identical")
        .otherwise("overwritten")
    )
    return existing.join(incoming, "file_name", "full").select(
        "file_name",
        change_type.alias("change_type"),
        "archive_id",
        "stored_bytes",
        "new_bytes",
    )


def audit_sources(
    archives: DataFrame, audit: Table, run_time: datetime | None = None
) -> DataFrame:
    """Append and return one audit record per source_url, listing its distinct CSV files.

    Counts are based only on each source's own archives; files are not deduplicated across sources.
    """
    run_time = utc_run_time(run_time)
    with staged(zips.scan_contents(archives)) as contents:
        csv_files = zips.get_csv_members(contents).select("archive_id", "file_name")
        records = (
            union_by_name([zips.check_archive_readability(contents), csv_files])
            .join(archives.select("archive_id", "source_url"), "archive_id")
            .groupBy("source_url")
            .agg(
                lit(run_time).alias("execution_time"),
                count("is_readable").alias("archive_count"),
                count_if(~col("is_readable")).alias("unreadable_count"),
                size(collect_set("file_name")).cast(LONG).alias("files_loaded"),
                sort_array(collect_set("file_name")).alias("file_names"),
            )
        )
        return audit.append(records)
