"""Fact table row counts, revenue and maximum ids, maintained without scanning unchanged shards."""

import logging
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tallyhouse.functions.measures import revenue
from tallyhouse.operators.merge import replace_by_key
from tallyhouse.schemas import AMOUNT_TOTAL, DATE, GOLD_FACTS, LONG, build_schema
from tallyhouse.sources.storage import Folder
from tallyhouse.sources.tables import Table, Version
from tallyhouse.sources.warehouse import order_shard

log = logging.getLogger(__name__)

_ID_COLUMNS = ("customer_id", "product_id")
_SUMMARY_SCHEMA = build_schema(
    fact_shard=LONG,
    rows=LONG,
    without_date_key=LONG,
    revenue=AMOUNT_TOTAL,
    last_day=DATE,
    **dict.fromkeys(_ID_COLUMNS, LONG),
    facts_version=LONG,
)


@dataclass(frozen=True)
class FactCounts:
    """Fact table totals, including the number of rows that cannot join to the date dimension."""

    rows: int
    without_date_key: int
    revenue: Decimal | None
    last_day: date | None = field(default=None, compare=False)


def _get_summary_table(table: Table) -> Table:
    return Table(table.spark, f"{table.name}_totals")


def _get_latest_version(table: Table) -> int:
    return Version.latest(Folder(table.spark, table.location)).number


def _read_summary_if_current(table: Table, version: int) -> DataFrame | None:
    """Return the summary if it has the expected columns and fact table version, otherwise None."""
    summary = _get_summary_table(table).read(_SUMMARY_SCHEMA)
    if (
        summary.columns != _SUMMARY_SCHEMA.names
        or summary.filter(col("facts_version") == version).isEmpty()
    ):
        return None
    return summary.drop("facts_version")


def _summarize_by_shard(table: Table, facts: DataFrame) -> DataFrame:
    shards = facts.to(GOLD_FACTS).groupBy(order_shard(table).alias("fact_shard"))
    return shards.agg(
        count("*").alias("rows"),
        count_if(isnull("date_key")).alias("without_date_key"),
        revenue(),
        F.max("order_date").alias("last_day"),
        *[F.max(name).alias(name) for name in _ID_COLUMNS],
    )


def _totals(table: Table) -> DataFrame:
    summary = _read_summary_if_current(table, _get_latest_version(table))
    return (
        _summarize_by_shard(table, table.read(GOLD_FACTS))
        if summary is None
        else summary
    )


def refresh_summary(table: Table, merged_shards: DataFrame) -> None:
    """Incrementally update the per-shard summary table from the shards returned by a merge.

    Falls back to a full refresh if the summary missed an earlier change, for example after a
    repair or an interrupted load.
    """
    version = _get_latest_version(table)
    if (previous := _read_summary_if_current(table, version - 1)) is None:
        summary = _summarize_by_shard(table, table.read())
    else:
        summary = replace_by_key(
            previous, _summarize_by_shard(table, merged_shards), ["fact_shard"]
        )
    _get_summary_table(table).replace(
        summary.withColumn("facts_version", lit(version)).to(_SUMMARY_SCHEMA)
    )


def get_max_id_candidates(table: Table) -> DataFrame:
    """Return the maximum customer_id and product_id in each shard of the fact table."""
    return _totals(table).select(*_ID_COLUMNS)


def count_facts(table: Table) -> FactCounts:
    """Return fact table totals, using the summary if current, and warn about null date keys."""
    sums = [coalesce(F.sum(name), lit(0)) for name in ("rows", "without_date_key")]
    counts = FactCounts(
        *_totals(table).agg(*sums, F.sum("revenue"), F.max("last_day")).first()
    )
    if counts.without_date_key:
        log.warning(
            "gold: %d of %d facts have no date key",
            counts.without_date_key,
            counts.rows,
        )
    return counts
