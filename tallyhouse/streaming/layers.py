"""Streaming Bronze, Silver and Gold loads that tolerate out-of-order input.

Batch loads use last-write-wins semantics. A stream cannot rely on arrival order, so these jobs
compare the stored and incoming versions of each file or order line and keep the latest.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, lit, sort_array, substring_index
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import AUDIT_CUTOFF, utc_run_time
from tallyhouse.lines import latest_version_order
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.merge import rework_keys
from tallyhouse.operators.ranking import keep_first
from tallyhouse.plans.bronze import land_members
from tallyhouse.plans.fact_counts import get_max_id_candidates
from tallyhouse.plans.gold import load_dimensions, load_facts, upgrade_schema
from tallyhouse.plans.silver import to_silver_rows, upsert_winners
from tallyhouse.schemas import LINE_KEY, LINE_VALUES, LONG, SILVER_ORDERS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archives import (
    find_archives,
    scan_contents,
    unreadable_archives,
)
from tallyhouse.sources.files import build_file_stream_reader
from tallyhouse.sources.order_csv import stream_order_files
from tallyhouse.sources.storage import Folder, materialize, staged
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse, order_shard
from tallyhouse.streaming.runner import start_stream


def upsert_latest_records(
    updates_df: DataFrame, table: Table, sequence_col: str
) -> DataFrame:
    """Upsert the latest version of each order line and return the rows of the rewritten shards."""

    def keep_latest(df: DataFrame) -> DataFrame:
        return keep_first(
            df.unionByName(updates_df), LINE_KEY, latest_version_order(sequence_col)
        )

    upsert = partial(rework_keys, keys=LINE_KEY, rework=keep_latest)
    return table.merge(updates_df, upsert, order_shard(table))


def archives_to_bronze(
    archive_folder: str,
    warehouse: Warehouse,
    archives_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new ZIP archive once, writing one record per batch to bronze_batch_audit."""
    Folder(warehouse.spark, warehouse.bronze_folder).make()
    reader = build_file_stream_reader(warehouse.spark, archives_per_batch)
    inventory = warehouse.table("bronze_inventory")
    audit = warehouse.table("bronze_batch_audit")

    def process_batch(archives_df: DataFrame, batch_id: int) -> None:
        with staged(scan_contents(archives_df), warehouse.spark) as contents_df:
            files_loaded = land_members(contents_df, warehouse.bronze_folder, inventory)
            # `archives_per_batch` bounds the size of this list.
            archive_names = collect_list(substring_index("archive_path", "/", -1))
            audit_df = unreadable_archives(contents_df).agg(
                lit(utc_run_time()).alias("execution_time"),
                lit(archive_folder).alias("source"),
                lit(batch_id).cast(LONG).alias("batch_id"),
                lit(files_loaded).cast(LONG).alias("files_loaded"),
                sort_array(archive_names).alias("unreadable_archives"),
            )
            audit.append(audit_df, batch_id)

    return start_stream(
        find_archives(reader, archive_folder), warehouse, "bronze", process_batch, every
    )


def bronze_to_silver(
    bronze_folder: str,
    warehouse: Warehouse,
    cutoff: date = AUDIT_CUTOFF,
    files_per_batch: int = 10_000,
    every: str | None = None,
    pass_on_changes: bool = False,
    header: bool = True,
) -> StreamingQuery:
    """Upsert each new CSV file into Silver once.

    A file overwritten under the same name is not reprocessed; use `load_changed_files` for that.
    With `pass_on_changes`, the stored rows for each batch's keys are also appended to the
    `silver_changes` change feed.
    """
    spark = warehouse.spark
    # Break ties in favor of the stored row, so that replaying a batch is idempotent.
    precedence = [*latest_version_order("file_name"), asc("modified_ts")]
    upsert_if_newer = partial(upsert_winners, precedence=precedence)

    def process_batch(lines_df: DataFrame, _: int) -> None:
        with staged(
            to_silver_rows(lines_df, utc_run_time(), cutoff), spark
        ) as batch_df:
            merged_df = warehouse.silver.merge(
                batch_df, upsert_if_newer, order_shard(warehouse.silver)
            )
            if pass_on_changes:
                changes_df = semi_join(merged_df, batch_df, LINE_KEY, nulls_match=True)
                changes_df.write.mode("append").parquet(
                    _get_change_folder(warehouse).uri
                )

    lines_df = stream_order_files(spark, bronze_folder, header, files_per_batch)
    return start_stream(lines_df, warehouse, "silver", process_batch, every)


def _get_change_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/silver_changes")


def silver_changes(warehouse: Warehouse) -> DataFrame:
    """Stream the change feed written by `bronze_to_silver`. Replayed batches produce duplicates."""
    folder = _get_change_folder(warehouse)
    folder.make()
    return (
        build_file_stream_reader(warehouse.spark)
        .schema(SILVER_ORDERS)
        .parquet(folder.uri)
    )


def silver_to_gold(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the star schema from a stream of Silver rows: one fact per key, with stable IDs.

    Facts have no version column, so gold_fact_sources tracks the Silver version of each fact.
    Duplicate and stale rows therefore have no effect.
    """
    spark, gold = warehouse.spark, warehouse.gold
    fact_sources = warehouse.table("gold_fact_sources")
    upgrade_schema(gold)
    # Scan the facts only once, since later facts use only IDs present in the dimensions.
    max_ids_df = materialize(
        get_max_id_candidates(gold.facts).agg(
            F.max("customer_id").alias("customer_id"),
            F.max("product_id").alias("product_id"),
        )
    )

    def process_batch(df: DataFrame, _: int) -> None:
        with staged(
            df.select(*LINE_KEY, *LINE_VALUES, "modified_ts"), spark
        ) as batch_df:
            _, merged_df = run_concurrently(
                spark,
                lambda: load_dimensions(batch_df, gold, max_ids_df),
                lambda: upsert_latest_records(batch_df, fact_sources, "modified_ts"),
            )
            load_facts(semi_join(merged_df, batch_df, LINE_KEY, nulls_match=True), gold)

    return start_stream(changes, warehouse, "gold", process_batch, every)
