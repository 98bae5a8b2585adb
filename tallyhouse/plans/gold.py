"""Gold: the star schema of sales facts with their date, customer and product dimensions."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from tallyhouse.functions.dates import date_attributes, date_key
from tallyhouse.functions.measures import sales_amount
from tallyhouse.functions.nulls import differs
from tallyhouse.functions.text import split_item, split_name
from tallyhouse.lines import filter_modified_since
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keys import assign_surrogate_keys, get_max_id
from tallyhouse.operators.merge import replace_by_key, find_new_keys
from tallyhouse.operators.shards import ShardMerge, count_rows_per_shard
from tallyhouse.plans.fact_counts import (
    FactCounts,
    count_facts,
    get_max_id_candidates,
    refresh_summary,
)
from tallyhouse.quality.profiles import check_key_uniqueness, preview_latest
from tallyhouse.schemas import (
    CUSTOMER_KEY,
    GOLD_CUSTOMERS,
    GOLD_DATES,
    GOLD_FACTS,
    GOLD_PRODUCTS,
    LINE_KEY,
    SILVER_ORDERS,
)
from tallyhouse.session import MERGE_SETTINGS, run_concurrently, with_defaults
from tallyhouse.sources.tables import Table, read_location
from tallyhouse.sources.warehouse import GoldTables, order_shard

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Row counts, added columns and sample rows of the star schema after a load."""

    facts: FactCounts
    customer_rows: int
    product_rows: int
    date_rows: int
    distinct_date_keys: int
    added_columns: list[str]
    latest_facts: list[Row] = field(repr=False)
    latest_dates: list[Row] = field(repr=False)


def load_gold(
    spark: SparkSession,
    silver_location: str,
    gold: GoldTables,
    changed_since: datetime | None = None,
    before_facts: Callable[[], None] | None = None,
) -> GoldReport:
    """Load the star schema from Silver, creating any missing tables.

    Dimensions are written before the facts that reference them, and each step is idempotent, so
    an interrupted load can be completed by rerunning it. With `changed_since`, only Silver rows
    modified at or after that time are loaded. The `before_facts` callback runs once the
    dimensions are written, and can abort the fact load by raising.
    """
    orders = filter_modified_since(
        read_location(spark, silver_location, SILVER_ORDERS), changed_since
    )
    added_columns = upgrade_schema(gold)
    shard = order_shard(gold.facts)
    _, shard_sizes = run_concurrently(
        spark,
        lambda: load_dimensions(orders, gold, get_max_id_candidates(gold.facts)),
        lambda: count_rows_per_shard(orders, shard),
    )
    if before_facts:
        before_facts()
    load_facts(orders, gold, shard_sizes)
    return _build_report(spark, gold, added_columns)


def upgrade_schema(gold: GoldTables) -> list[str]:
    """Add columns missing from older tables, such as date_key, and return them as table.column.

    Later loads populate these columns only on the rows they upsert; other rows stay null.
    """
    added_columns = [
        f"{table.short_name}.{column}"
        for table, schema in ((gold.dates, GOLD_DATES), (gold.facts, GOLD_FACTS))
        for column in table.add_missing_columns(schema)
    ]
    for column in added_columns:
        log.info("gold: added column %s", column)
    return added_columns


def backfill_date_keys(gold: GoldTables) -> None:
    """Backfill date_key on every fact with an order date, even those that loads no longer update.

    The date dimension is loaded first. Only shards with a missing or wrong date_key are rewritten.
    """
    upgrade_schema(gold)
    dated_facts = gold.facts.read().filter(isnotnull("order_date"))
    load_dates(dated_facts, gold.dates)

    stale_facts = dated_facts.filter(differs("date_key", date_key("order_date")))
    new_date_key = coalesce(date_key("order_date"), "date_key")
    shard = order_shard(gold.facts)
    gold.facts.merge(
        stale_facts, lambda facts, _: facts.withColumn("date_key", new_date_key), shard
    )


def load_dimensions(orders: DataFrame, gold: GoldTables, ids_in_use: DataFrame) -> None:
    """Load all three dimensions. New ids also avoid those in `ids_in_use`, normally the facts.

    Otherwise a new member could reuse the id of an orphaned fact and be credited with its sales.
    """
    run_concurrently(
        gold.facts.spark,
        lambda: load_dates(orders, gold.dates),
        lambda: load_customers(orders, gold.customers, ids_in_use),
        lambda: load_products(orders, gold.products, ids_in_use),
    )


def load_dates(orders: DataFrame, dates: Table) -> None:
    """Upsert one row per order date, including null, replacing any existing rows for that date."""
    order_dates = (
        orders.select("order_date")
        .distinct()
        .withColumns(date_attributes("order_date"))
    )
    dates.replace(replace_by_key(dates.read(GOLD_DATES), order_dates, ["order_date"]))


def load_customers(orders: DataFrame, customers: Table, *ids_in_use: DataFrame) -> None:
    """Append new (name, email) pairs. A changed email creates a new customer."""
    existing = customers.read(GOLD_CUSTOMERS)
    attributes = split_name("customer_name")
    customers.append(
        _build_new_members(
            orders, existing, CUSTOMER_KEY, attributes, "customer_id", ids_in_use
        )
    )


def load_products(orders: DataFrame, products: Table, *ids_in_use: DataFrame) -> None:
    """Append new items, split into name and size. A null item also gets a dimension row."""
    existing = products.read(GOLD_PRODUCTS)
    attributes = split_item("item")
    products.append(
        _build_new_members(
            orders, existing, ["item"], attributes, "product_id", ids_in_use
        )
    )


def _build_new_members(
    orders: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    attributes: dict[str, Column],
    id_column: str,
    ids_in_use: Sequence[DataFrame],
) -> DataFrame:
    new_keys = find_new_keys(orders, existing, natural_key)
    max_id = get_max_id(id_column, existing, *ids_in_use)
    new_members = assign_surrogate_keys(new_keys, natural_key, id_column, max_id)
    return new_members.withColumns(attributes).to(existing.schema)


def _build_id_lookup(
    dimension: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    return dimension.groupBy(*natural_key).agg(F.min(id_column).alias(id_column))


def build_facts(orders: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Build one fact per order row, with product_id, date_key and the customer's natural key.

    The customer dimension grows with the orders, so customer_id is resolved during the fact merge.
    """
    date_keys = _build_id_lookup(dates, ["order_date"], "date_key").withColumn(
        "_known_day", col("order_date")
    )
    facts = lookup(orders, date_keys, ["order_date"])
    facts = lookup(facts, _build_id_lookup(products, ["item"], "product_id"), ["item"])
    facts = facts.withColumns(
        {"order_date": col("_known_day"), "sales_amount": sales_amount()}
    )
    fact_columns = [name for name in GOLD_FACTS.names if name != "customer_id"]
    return facts.select(*fact_columns, *CUSTOMER_KEY)


def load_facts(
    orders: DataFrame, gold: GoldTables, shard_sizes: Mapping[int, int] | None = None
) -> None:
    """Upsert facts for the given Silver rows, looking up ids in the existing dimensions.

    A fact with a null or unmatched natural key is kept with a null id; an unmatched date also gives
    a null order_date. If a dimension has duplicate members, the smallest id is used.

    Pass precomputed `shard_sizes` (rows per shard) to avoid an extra scan of `orders`.
    """
    facts = build_facts(orders, gold.products.read(), gold.dates.read())
    shard = order_shard(gold.facts)
    shard_sizes = (
        count_rows_per_shard(orders, shard) if shard_sizes is None else shard_sizes
    )
    upsert = partial(
        ShardMerge(LINE_KEY, shard, shard_sizes).replace_with_ids,
        ids=_build_id_lookup(gold.customers.read(), CUSTOMER_KEY, "customer_id"),
        natural_key=CUSTOMER_KEY,
    )
    with with_defaults(gold.facts.spark, MERGE_SETTINGS):
        rewritten = gold.facts.merge(
            facts, upsert, shard, shard_sizes, is_gathered=True, if_missing=GOLD_FACTS
        )
    refresh_summary(gold.facts, rewritten)


def _build_report(
    spark: SparkSession, gold: GoldTables, added_columns: list[str]
) -> GoldReport:
    def summarize_facts() -> tuple[FactCounts, list[Row]]:
        counts = count_facts(gold.facts)
        return counts, preview_latest(gold.facts.read(), 10, counts.last_day)

    dates = gold.dates.read()
    (
        (fact_counts, latest_facts),
        customer_count,
        product_count,
        date_key_stats,
        latest_dates,
    ) = run_concurrently(
        spark,
        summarize_facts,
        gold.customers.read().count,
        gold.products.read().count,
        check_key_uniqueness(dates, ["date_key"]).first,
        lambda: preview_latest(dates, 5),
    )
    report = GoldReport(
        fact_counts,
        customer_count,
        product_count,
        date_key_stats.row_count,
        date_key_stats.distinct_keys,
        added_columns,
        latest_facts,
        latest_dates,
    )
    log.info("gold: %s", report)
    if not date_key_stats.is_unique:
        log.warning(
            "gold: %d date rows share %d keys",
            report.date_rows,
            report.distinct_date_keys,
        )
    return report
