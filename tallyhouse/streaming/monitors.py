"""Live metrics computed from a stream of typed order lines."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, isnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.measures import line_count, revenue, sales_amount, units
from tallyhouse.functions.nulls import any_null
from tallyhouse.lines import clean_lines, get_line_versions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.merge import replace_by_key
from tallyhouse.quality.deliveries import LATE_AFTER_DAYS
from tallyhouse.schemas import (
    AMOUNT_FIELDS,
    AMOUNT_TOTAL,
    CUSTOMER_KEY,
    DATE,
    INSTANT,
    LINE_KEY,
    LONG,
    TEXT,
    build_schema,
)
from tallyhouse.sources.storage import staged
from tallyhouse.sources.warehouse import Warehouse, order_shard
from tallyhouse.streaming.layers import upsert_latest_records
from tallyhouse.streaming.runner import start_stream

DAILY_REVENUE_SCHEMA = build_schema(
    order_date=DATE, line_count=LONG, revenue=AMOUNT_TOTAL, units=LONG
)
DELIVERY_MONITOR_SCHEMA = build_schema(
    export_date=DATE,
    line_count=LONG,
    null_key_lines=LONG,
    null_date_lines=LONG,
    null_amount_lines=LONG,
    late_lines=LONG,
)
CUSTOMER_ACTIVITY_SCHEMA = build_schema(
    customer_name=TEXT,
    email=TEXT,
    order_count=LONG,
    first_date=DATE,
    last_date=DATE,
    last_exported_ts=INSTANT,
)


def track_daily_revenue(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily_revenue table, deduplicating lines and applying corrections.

    The latest version of each line is stored. Each batch recomputes the totals of the affected
    shards instead of applying deltas, so a replay cannot double-count.
    """
    lines_table = warehouse.table("daily_revenue_lines")
    by_shard = warehouse.table("daily_revenue_by_shard")
    totals_table = warehouse.table("daily_revenue")

    def process_batch(df: DataFrame, _: int) -> None:
        with staged(get_line_versions(df), warehouse.spark) as batch_df:
            merged_df = upsert_latest_records(batch_df, lines_table, "file_name")
        updates_df = (
            merged_df.withColumn("sales_amount", sales_amount())
            .groupBy(order_shard(lines_table).alias("order_shard"), "order_date")
            .agg(line_count(), revenue(), units())
        )
        by_shard.replace(
            replace_by_key(
                by_shard.read(updates_df.schema), updates_df, ["order_shard"]
            )
        )
        totals_table.replace(
            by_shard.read()
            .groupBy("order_date")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("revenue").cast(AMOUNT_TOTAL).alias("revenue"),
                F.sum("units").alias("units"),
            )
        )

    return start_stream(lines, warehouse, "daily_revenue", process_batch, every)


def track_deliveries(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the delivery_monitor table: null and late-arriving line counts per export date.

    The state holds only one row per day, so it never needs to be evicted.
    """
    is_late = datediff(utc_day("exported_ts"), "order_date") > LATE_AFTER_DAYS
    counts_df = lines.groupBy(utc_day("exported_ts").alias("export_date")).agg(
        line_count(),
        count_if(any_null(*LINE_KEY)).alias("null_key_lines"),
        count_if(isnull("order_date")).alias("null_date_lines"),
        count_if(any_null(*AMOUNT_FIELDS)).alias("null_amount_lines"),
        count_if(is_late).alias("late_lines"),
    )
    monitor_table = warehouse.table("delivery_monitor")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        monitor_table.replace(batch_df)

    return start_stream(
        counts_df, warehouse, "delivery_monitor", process_batch, every, "complete"
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch, without a shuffle or streaming state."""

    def deduplicate(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def track_customers(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's exact order count and first and last purchase dates.

    Each batch appends only the updated customers; read the result with `customer_activity`.

    The state has one small entry per order rather than a set per customer, so a high-volume
    customer does not cause skew. Streaming deduplication has no partial aggregation, so rows are
    deduplicated map-side first. Otherwise, every line of a huge order would shuffle to one task.
    """
    cleaned_df = clean_lines(lines)
    orders_df = cleaned_df.select(*CUSTOMER_KEY, "sales_order_number").dropna()
    deduped_df = _deduplicate_within_batches(orders_df).dropDuplicates()
    activity_df = (
        union_by_name(
            [deduped_df, cleaned_df.select(*CUSTOMER_KEY, "order_date", "exported_ts")]
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("sales_order_number").alias("order_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.max("exported_ts").alias("last_exported_ts"),
        )
    )
    changes_table = warehouse.table("customer_activity_changes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_table.append(batch_df, batch_id, condense=_get_latest_activity)

    return start_stream(
        activity_df, warehouse, "customer_activity", process_batch, every, "update"
    )


def customer_activity(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer, as of the last batch committed by `track_customers`."""
    return _get_latest_activity(
        warehouse.table("customer_activity_changes").read(CUSTOMER_ACTIVITY_SCHEMA)
    )


def _get_latest_activity(changes: DataFrame) -> DataFrame:
    """Return the latest metrics per customer, using min or max since each metric is monotonic."""
    return changes.groupBy(*CUSTOMER_KEY).agg(
        F.max("order_count").alias("order_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_exported_ts").alias("last_exported_ts"),
    )
