"""Repair an existing warehouse: deduplicate rows and dimension members, and correct sales amounts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.dates import utc_run_time
from tallyhouse.functions.measures import sales_amount
from tallyhouse.functions.nulls import any_of, differs
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import AMOUNT_TOTAL, LONG, ORDER_FIELDS, TEXT, build_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import staged
from tallyhouse.sources.tables import Table, create_literal_df
from tallyhouse.sources.warehouse import Warehouse, order_shard

REPAIRED_TABLES = ("silver_orders", "gold_facts", "gold_products", "gold_dates")
_SUMMARY_SCHEMA = build_schema(
    table_name=TEXT,
    rows_before=LONG,
    rows_corrected=LONG,
    rows_removed=LONG,
    rows_after=LONG,
    revenue_before=AMOUNT_TOTAL,
    revenue_after=AMOUNT_TOTAL,
)


def repair_warehouse(
    warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Repair `REPAIRED_TABLES`, append a summary of each to repair_log and return the summaries.

    Silver is deduplicated by order fields (keeping the earliest row), dates by day, and products by
    item (keeping the smallest id). Facts are remapped to that id, have their amount recomputed
    where possible, and are then deduplicated. All deduplication is null-safe.

    Before a table is modified, the original affected rows are appended to TABLE_repairs with the
    repair reasons and the number of copies found and removed. Facts are repaired before products,
    so no fact ever references a deleted product. A rerun leaves repaired tables unchanged and
    completes an interrupted repair.
    """
    spark, gold, run_time = warehouse.spark, warehouse.gold, utc_run_time(run_time)

    def repair_facts_and_products() -> list[dict]:
        fact_summary = _repair_facts(gold.facts, gold.products.read(), run_time)
        return [
            fact_summary,
            _repair_table(gold.products, run_time, ["item"], ["product_id"]),
        ]

    silver_summary, date_summary, other_summaries = run_concurrently(
        spark,
        lambda: _repair_table(
            warehouse.silver, run_time, ORDER_FIELDS.names, ["created_ts"]
        ),
        lambda: _repair_table(gold.dates, run_time, ["order_date"]),
        repair_facts_and_products,
    )
    summaries = create_literal_df(
        spark, _SUMMARY_SCHEMA, silver_summary, date_summary, *other_summaries
    )
    log_entries = warehouse.table("repair_log").append(
        summaries.withColumn("run_time", lit(run_time))
    )
    return log_entries.drop("run_time")


def _repair_facts(facts: Table, products: DataFrame, run_time: datetime) -> dict:
    canonical_ids = products.groupBy("item").agg(F.min("product_id").alias("_survivor"))
    id_mapping = lookup(products, canonical_ids, ["item"], nulls_match=True)
    id_mapping = id_mapping.select("product_id", "_survivor").filter(
        differs("product_id", "_survivor")
    )
    corrections = {
        "product_id": coalesce("_survivor", "product_id"),
        "sales_amount": coalesce(sales_amount(), "sales_amount"),
    }
    existing = facts.read()
    with staged(id_mapping) as staged_mapping:
        enriched = lookup(existing, staged_mapping, ["product_id"])
        return _repair_table(
            facts, run_time, existing.columns, (), enriched, corrections
        )


def _repair_table(
    table: Table,
    run_time: datetime,
    dedup_key: Sequence[str],
    order_by: Sequence[str] = (),
    enriched: DataFrame | None = None,
    corrections: Mapping[str, Column] | None = None,
) -> dict:
    """Apply `corrections`, deduplicate by `dedup_key` and return a repair summary.

    `enriched` holds the table's rows plus any helper columns that the corrections need. Exact
    duplicates are aggregated into counts before ranking, so they cannot skew the window partitions.
    """
    existing, corrections = table.read(), corrections or {}
    columns = existing.columns
    copies = col("copies")
    repaired = struct(
        *[corrections.get(name, col(name)).alias(name) for name in columns]
    )
    change_flags = {
        f"wrong_{name}": differs(name, f"repaired.{name}") for name in corrections
    }
    is_corrected = any_of([lit(False), *change_flags.values()])
    dedup_window = Window.partitionBy(
        *[f"repaired.{name}" for name in dedup_key]
    ).orderBy(*change_flags.values(), *map(asc_nulls_last, [*order_by, *columns]))
    source = existing if enriched is None else enriched
    annotated = (
        source.groupBy(source.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("repaired", repaired)
        .withColumn(
            "copies_removed",
            copies - (row_number().over(dedup_window) == 1).cast("int"),
        )
        .withColumn(
            "reasons",
            concat_matching_names(
                change_flags | {"repeated": col("copies_removed") > 0}
            ),
        )
    )
    amount = (
        col("sales_amount")
        if "sales_amount" in columns
        else lit(None).cast(AMOUNT_TOTAL)
    )
    with staged(annotated) as staged_rows:
        affected = staged_rows.filter(col("reasons") != "")
        audit_trail = affected.drop("repaired").withColumn("run_time", lit(run_time))
        sum_exprs = (
            copies,
            when(is_corrected, copies),
            "copies_removed",
            amount * copies,
        )
        _, (rows_before, rows_corrected, rows_removed, revenue_before) = (
            run_concurrently(
                table.spark,
                lambda: Table(table.spark, f"{table.name}_repairs").append(audit_trail),
                staged_rows.agg(*map(F.sum, sum_exprs)).first,
            )
        )
        if rows_corrected or rows_removed:
            _overwrite_table(
                table,
                staged_rows.filter(copies > col("copies_removed")).select("repaired.*"),
            )

    rows_after, revenue_after = table.read().agg(F.count("*"), F.sum(amount)).first()
    counts = [
        count or 0 for count in (rows_before, rows_corrected, rows_removed, rows_after)
    ]
    values = [table.short_name, *counts, revenue_before, revenue_after]
    return dict(zip(_SUMMARY_SCHEMA.names, values, strict=True))


def _overwrite_table(table: Table, df: DataFrame) -> None:
    """Overwrite the table with `df`. Every order line keeps a row, so a merge replaces all shards."""
    if "sales_order_number" in df.columns:
        table.merge(df, lambda _, repaired: repaired, order_shard(table))
    else:
        table.replace(df)
