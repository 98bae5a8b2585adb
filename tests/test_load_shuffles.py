"""Tests for the number of shuffles in load query plans."""

import re
from collections import defaultdict

import pytest

from tallyhouse.operators.merge import find_new_keys
from tallyhouse.plans import loads, queries
from tallyhouse.schemas import ORDER_LINES
from tallyhouse.sources.tables import Table
from tests.support import get_query_plan, create_df, make_order_line, utc


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[str]]:
    """Capture the query plan of each write, keyed by table name."""
    plans = defaultdict(list)
    original_write = Table._write

    def write_spy(table, df, *partition_by):
        plans[table.short_name].append(get_query_plan(df))
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(Table, "_write", write_spy)
    return plans


def test_incremental_loads_merge_without_joining_existing_rows(
    spark, warehouse, writes
):
    for day, orders in enumerate([("SO1", "SO2"), ("SO2", "SO2", "SO3")], start=1):
        lines_df = create_df(
            spark, ORDER_LINES, [make_order_line(order) for order in orders]
        )
        report = loads.load_delivery(
            warehouse, lines_df, utc(2022, 1, day), only_changed=True
        )
    assert (report.silver.keys_inserted, report.silver.keys_updated) == (1, 1)
    assert report.gold.facts.rows == 3
    assert [plan.count("Exchange") for plan in writes["silver_orders"]] == [1, 1]
    assert not any("LeftAnti" in plan for plan in writes["gold_facts"])


def test_upsert_deduplicates_and_merges_in_one_shuffle(spark, awkward_export, writes):
    queries.silver_upsert(spark, awkward_export)
    (plan,) = writes["silver_orders"]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_restart_merges_each_layer_once_without_joining_existing_rows(
    spark, awkward_export, writes
):
    queries.warehouse_restart(spark, awkward_export)
    (silver_plan,), (facts_plan,) = writes["silver_orders"], writes["gold_facts"]
    assert silver_plan.count("Exchange") == 1 and "LeftAnti" not in facts_plan


def test_fact_load_avoids_customer_shuffle_join_when_broadcast_is_disabled(
    spark, settings, warehouse, writes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loads.load_delivery(warehouse, create_df(spark, ORDER_LINES, [make_order_line()]))
    (plan,) = writes["gold_facts"]
    assert not re.search(r"Join \[.*customer_name.*LeftOuter", plan)
    gold = warehouse.gold
    assert (
        gold.facts.read().first().customer_id
        == gold.customers.read().first().customer_id
    )


def test_merges_use_small_input_partitions_and_restore_session_config(
    spark, warehouse, monkeypatch
):
    max_bytes_by_table = {}
    original_write = Table._write
    conf_key = "spark.sql.files.maxPartitionBytes"

    def write_spy(table, df, *partition_by):
        max_bytes_by_table[table.short_name] = spark.conf.get(conf_key, None)
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(Table, "_write", write_spy)
    spark.conf.unset(conf_key)
    loads.load_delivery(warehouse, create_df(spark, ORDER_LINES, [make_order_line()]))
    assert (
        max_bytes_by_table["silver_orders"] == max_bytes_by_table["gold_facts"] == "32m"
    )
    assert spark.conf.get(conf_key, None) is None
    assert all(".zstd." in uri for uri in warehouse.gold.facts.read().inputFiles())


def test_find_new_keys_uses_one_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    schema = "name int, note int"
    incoming_df = create_df(
        spark, schema, [(1, 1), (1, None), (2, None), (2, None), (3, 1)]
    )
    existing_df = create_df(spark, schema, [(1, 1), (1, 1), (1, None), (4, 1)])
    new_keys_df = find_new_keys(incoming_df, existing_df, ["name", "note"])
    assert get_query_plan(new_keys_df).count("Exchange") == 1
    assert sorted(map(tuple, new_keys_df.collect())) == [(2, None), (3, 1)]
