"""Silver layer: one cleaned, flagged and timestamped row per order line."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tallyhouse.functions.dates import AUDIT_CUTOFF, flag_before, utc_run_time
from tallyhouse.functions.measures import line_count
from tallyhouse.lines import get_latest_lines, get_line_versions, latest_version_order
from tallyhouse.operators.merge import rework_keys, update_or_insert
from tallyhouse.operators.ranking import keep_first
from tallyhouse.operators.shards import ShardMerge
from tallyhouse.quality.profiles import preview_latest
from tallyhouse.schemas import LINE_KEY
from tallyhouse.session import MERGE_SETTINGS, run_concurrently, with_defaults
from tallyhouse.sources.order_csv import read_order_files
from tallyhouse.sources.storage import staged
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import order_shard

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 10
_INSERT_ONLY_COLUMNS = ("created_ts",)


@dataclass(frozen=True)
class SilverReport:
    """Metrics for a Silver load. The previews contain PII and are excluded from the repr."""

    rows_read: int
    rows_kept: int
    rows_removed: int
    keys_inserted: int
    keys_updated: int
    rows_stored: int
    sample: list[Row] = field(default_factory=list, repr=False)
    latest_orders: list[Row] = field(default_factory=list, repr=False)


def to_silver_rows(
    lines: DataFrame, run_time: datetime, cutoff: date = AUDIT_CUTOFF
) -> DataFrame:
    """Clean and deduplicate incoming lines and add audit columns, as in an initial Silver load."""
    return _with_audit_columns(get_latest_lines(lines), run_time, cutoff)


def _with_audit_columns(
    lines: DataFrame, run_time: datetime | None, cutoff: date
) -> DataFrame:
    load_ts = lit(utc_run_time(run_time))
    is_flagged = flag_before("order_date", cutoff)
    return lines.withColumns(
        {"is_flagged": is_flagged, "created_ts": load_ts, "modified_ts": load_ts}
    )


def upsert_orders(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch, updating all columns but created_ts on a match. No rows are deleted."""
    return update_or_insert(stored, batch, LINE_KEY, keep=_INSERT_ONLY_COLUMNS)


def upsert_winners(
    stored: DataFrame, batch: DataFrame, precedence: Sequence[Column]
) -> DataFrame:
    """Upsert like `upsert_orders`, but keep a stored row if it ranks first by `precedence`."""

    def resolve_conflicts(matched: DataFrame) -> DataFrame:
        return upsert_orders(
            matched, keep_first(matched.unionByName(batch), LINE_KEY, precedence)
        )

    return rework_keys(stored, batch, LINE_KEY, resolve_conflicts)


def merge_lines(
    lines: DataFrame,
    silver: Table,
    run_time: datetime | None = None,
    cutoff: date = AUDIT_CUTOFF,
    keep_newer_files: bool = False,
) -> SilverReport:
    """Clean, deduplicate and upsert typed order lines, creating the table if it is missing.

    Rerunning with the same lines changes only modified_ts. With `keep_newer_files`, a stored row
    is left unchanged if its file name sorts after that of the incoming line.
    """
    count_before = silver.read().count() if silver.exists() else 0
    shard = order_shard(silver)
    by_shard = lines.groupBy(shard.alias("shard"))
    shard_stats = by_shard.agg(
        line_count(), F.max("order_date").alias("last_day")
    ).collect()
    shard_sizes = {row.shard: row.line_count for row in shard_stats}
    if keep_newer_files and count_before:
        upsert_by_file = partial(
            upsert_winners, precedence=[desc("file_name"), desc("modified_ts")]
        )
        # Stage the batch: this merge reads it twice and broadcasts it if it is known to be small.
        with staged(to_silver_rows(lines, run_time, cutoff)) as batch:
            silver.merge(batch, upsert_by_file, shard, shard_sizes)
    else:
        versions = _with_audit_columns(get_line_versions(lines), run_time, cutoff)
        upsert = partial(
            ShardMerge(LINE_KEY, shard, shard_sizes).update_or_insert,
            precedence=latest_version_order("file_name"),
            keep=_INSERT_ONLY_COLUMNS,
        )
        with with_defaults(silver.spark, MERGE_SETTINGS):
            silver.merge(versions, upsert, shard, shard_sizes, is_gathered=True)

    merged = silver.read()
    read_count = sum(shard_sizes.values())
    max_order_date = max(
        (row.last_day for row in shard_stats if row.last_day), default=None
    )
    key_count, count_after, sample, latest_orders = run_concurrently(
        silver.spark,
        (lines.select(*LINE_KEY).distinct() if count_before else merged).count,
        merged.count,
        lambda: merged.take(_PREVIEW_ROWS),
        lambda: preview_latest(merged, _PREVIEW_ROWS, max_order_date),
    )
    report = SilverReport(
        rows_read=read_count,
        rows_kept=key_count,
        rows_removed=read_count - key_count,
        keys_inserted=count_after - count_before,
        keys_updated=key_count - (count_after - count_before),
        rows_stored=count_after,
        sample=sample,
        latest_orders=latest_orders,
    )
    log.info("%s: %s", silver.name, report)
    return report


def load_silver(
    spark: SparkSession,
    bronze_folder: str,
    table_name: str,
    run_time: datetime | None = None,
    cutoff: date = AUDIT_CUTOFF,
    header: bool = True,
) -> SilverReport:
    """Upsert the lines of all CSV files in the Bronze folder into the named Silver table."""
    with staged(read_order_files(spark, bronze_folder, header)) as lines:
        return merge_lines(lines, Table(spark, table_name), run_time, cutoff)
