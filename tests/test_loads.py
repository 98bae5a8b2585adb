"""Tests for Silver and Gold loads: initial loads, corrections, reruns, restarts and schema upgrades."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.plans import gold, history, loads, queries, queries_sql, silver
from tallyhouse.plans.fact_counts import count_facts, get_max_id_candidates
from tallyhouse.plans.repair import REPAIRED_TABLES, repair_warehouse
from tallyhouse.plans.validated import load_validated
from tallyhouse.quality.deliveries import validate_lines
from tallyhouse.quality.gate import QualityGateError
from tallyhouse.schemas import ORDER_LINES
from tallyhouse.semantic.model import SalesModel
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import GoldTables, Warehouse, order_shard
from tests.support import (
    assert_ids_match_natural_keys,
    assert_matches_sql,
    to_multiset,
    csv_bytes,
    read_exported_table,
    create_df,
    make_order_line,
    collect_records,
    utc,
    write_export,
    zip_bytes,
)
from tests.test_bronze import get_expected_bronze_files

ID_COLUMNS = ("customer_id", "product_id")

# Two synthetic source files that exercise every cleaning rule.
ARCHIVE = zip_bytes(
    (
        "2019.csv",
        csv_bytes(
            'SO1,1,2019-07-31,"  Ana Lima "," ANA@Example.com ",'
            '"Trail Bike, 42",1,3399.99,271.9992',
            "SO1,2,2019-07-31,Ana Lima,ana@example.com,Bottle,2,4.99,0.7984",
            'SO2,1,2019-08-01,,,"Jersey, M, Blue",1,50.00,4.005',
            'SO3,1,2019-08-01,"   ","  ",Bottle,1,4.99,0.3992',
        ),
    ),
    (
        "2020.csv",
        csv_bytes(
            "SO1,2,2019-07-31,Ana Lima,ana@example.com,Bottle,2,4.99,0.7984",
            'SO4,1,2020-02-29,Rui da Costa,rui@example.com,"Trail Bike, 42",1,3399.99,',
            "SO5,1,not-a-date,Sol,sol@example.com,,3,10.00,2.40",
            "SO6,1,2020-03-01,Ana Lima,ana@example.org,Bottle,5,4.99,1.996",
            "SO6,1,2020-03-01,Ana Lima,ana@example.org,Bottle,1,4.99,0.3992",
        ),
    ),
)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "orders.zip").write_bytes(ARCHIVE)
    return str(tmp_path / "inbox")


def snapshot_gold_tables(tables: GoldTables) -> list:
    return [
        to_multiset(t.read())
        for t in (tables.dates, tables.customers, tables.products, tables.facts)
    ]


def load_test_delivery(warehouse, day, *lines, **options):
    lines_df = create_df(warehouse.spark, ORDER_LINES, list(lines))
    return loads.load_delivery(warehouse, lines_df, utc(2022, 1, day), **options)


def test_full_load_builds_star_schema_and_is_idempotent(spark, inbox, warehouse):
    report = loads.load_warehouse(spark, inbox, warehouse.root, utc(2022, 1, 1))
    columns = (
        "sales_order_number",
        "customer_name",
        "email",
        "last_name",
        "item_size",
        "mmmyyyy",
    )
    wide_df = SalesModel.read(spark, warehouse.root).wide()
    assert set(
        to_multiset(wide_df.select(*columns, col("sales_amount").cast("string")))
    ) == {
        ("SO1", "Ana Lima", "ana@example.com", "Lima", "42", "Jul-2019", "3671.99"),
        ("SO1", "Ana Lima", "ana@example.com", "Lima", None, "Jul-2019", "10.78"),
        ("SO2", "Unknown", "unknown@unknown.com", None, "M", "Aug-2019", "54.01"),
        ("SO3", "Unknown", "", None, None, "Aug-2019", "5.39"),
        ("SO4", "Rui da Costa", "rui@example.com", "da", "42", "Feb-2020", None),
        ("SO5", "Sol", "sol@example.com", None, None, None, "32.40"),
        ("SO6", "Ana Lima", "ana@example.org", "Lima", None, "Mar-2020", "5.39"),
    }
    assert (report.silver.rows_read, report.silver.rows_removed) == (9, 2)
    assert report.silver.latest_orders[0].sales_order_number == "SO6"
    assert report.gold.facts == gold.FactCounts(7, 1, Decimal("3779.96"))
    assert report.gold.date_rows == report.gold.distinct_date_keys == 5
    assert "example.com" not in repr(report)

    initial_snapshot = snapshot_gold_tables(warehouse.gold)
    loads.load_warehouse(spark, inbox, warehouse.root, utc(2022, 1, 2))
    assert snapshot_gold_tables(warehouse.gold) == initial_snapshot
    assert set(to_multiset(warehouse.table("load_log").read())) == {
        (1, utc(2022, 1, 1), 9, 7, 0, 7, 6, 4, 5, 7, Decimal("3779.96")),
        (2, utc(2022, 1, 2), 9, 0, 7, 7, 6, 4, 5, 7, Decimal("3779.96")),
    }
    duplicate_checks_df = (
        warehouse.table("quality_checks").read().filter("check_name = 'repeated_key'")
    )
    assert to_multiset(duplicate_checks_df.select("layer", "violations")) == {
        ("bronze", 2): 2,
        ("silver", 0): 2,
    }


def test_failed_quality_gate_blocks_gold_load(spark, inbox, warehouse):
    with pytest.raises(QualityGateError):
        loads.load_warehouse(spark, inbox, warehouse.root, allowed_violations=0)
    assert loads.load_gold_if_valid(warehouse) is None
    assert warehouse.silver.exists() and not warehouse.gold.dates.exists()
    assert loads.load_gold_if_valid(warehouse, allowed_violations=1).facts.rows == 7
    assert all(
        row["reason"]
        for row in collect_records(warehouse.table("quality_checks").read())
    )


def test_corrections_preserve_created_timestamps_and_surrogate_keys(warehouse):
    load_test_delivery(
        warehouse,
        1,
        make_order_line("SO1"),
        make_order_line("SO2"),
        make_order_line(None),
        make_order_line("SO3"),
    )
    _, customers_before, products_before, _ = snapshot_gold_tables(warehouse.gold)
    corrections = [
        make_order_line("SO1", quantity=2, file_name="2019.csv"),
        make_order_line("SO2", tax=None),
        make_order_line(None),
        make_order_line("SO900000000", email="new@example.com", item="Cap"),
    ]
    report = load_test_delivery(warehouse, 2, *corrections, only_changed=True)

    first_ts = utc(2022, 1, 1)
    second_ts = utc(2022, 1, 2)
    assert (report.silver.keys_inserted, report.silver.keys_updated) == (1, 3)
    timestamps_df = warehouse.silver.read().select(
        "sales_order_number", "created_ts", "modified_ts"
    )
    assert to_multiset(timestamps_df) == {
        ("SO1", first_ts, second_ts): 1,
        ("SO2", first_ts, second_ts): 1,
        (None, first_ts, second_ts): 1,
        ("SO3", first_ts, first_ts): 1,
        ("SO900000000", second_ts, second_ts): 1,
    }
    amounts = to_multiset(
        warehouse.gold.facts.read().select("sales_order_number", "sales_amount")
    )
    assert amounts == dict.fromkeys(
        [("SO1", 208), ("SO2", None), (None, 108), ("SO3", 108), ("SO900000000", 108)],
        1,
    )
    _, customers_after, products_after, _ = snapshot_gold_tables(warehouse.gold)
    assert customers_before < customers_after and products_before < products_after


def test_restart_preserves_surrogate_keys_assigned_before_crash(spark, warehouse):
    load_test_delivery(warehouse, 1, make_order_line("SO1"))
    *_, facts_before = snapshot_gold_tables(warehouse.gold)
    new_line = make_order_line(
        "SO2", customer_name="Rui", item="Cap", order_date=date(2020, 4, 1)
    )

    def simulate_crash():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_test_delivery(warehouse, 2, new_line, before_facts=simulate_crash)
    *dimensions, facts = snapshot_gold_tables(warehouse.gold)
    assert facts == facts_before and [len(rows) for rows in dimensions] == [2, 2, 2]

    for table in spark.catalog.listTables(warehouse.database):
        spark.sql(f"DROP TABLE {warehouse.database}.{table.name}")
    load_test_delivery(Warehouse(spark, warehouse.root), 3, new_line)
    assert snapshot_gold_tables(warehouse.gold)[:3] == dimensions
    assert warehouse.gold.facts.read_by_name().dropna().count() == 2


def test_named_delivery_resumes_after_silver(spark, warehouse):
    def simulate_crash():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_test_delivery(
            warehouse,
            1,
            make_order_line(),
            name="week 1",
            only_changed=True,
            before_facts=simulate_crash,
        )
    silver_files = warehouse.silver.read().inputFiles()
    load_test_delivery(
        Warehouse(spark, warehouse.root),
        2,
        make_order_line(),
        name="week 1",
        only_changed=True,
    )

    assert warehouse.silver.read().inputFiles() == silver_files
    load_log_df = (
        warehouse.table("load_log")
        .read()
        .select("run_time", "keys_inserted", "fact_rows")
    )
    assert to_multiset(load_log_df) == {(utc(2022, 1, 1), 1, 1): 1}
    assert (
        load_test_delivery(
            warehouse, 3, make_order_line("SO2"), name="week 2"
        ).gold.facts.rows
        == 2
    )


def test_incremental_load_reads_only_changed_files_and_matches_full_load(warehouse):
    bronze_dir = Path(warehouse.bronze_folder.removeprefix("file:"))
    bronze_dir.mkdir()

    def write_bronze_file(year: int, quantities: dict[str, int]) -> None:
        lines = [
            f"{order},1,2020-01-01,Ana,,Cap,{n},1,0" for order, n in quantities.items()
        ]
        (bronze_dir / f"{year}.csv").write_bytes(csv_bytes(*lines))

    write_bronze_file(2019, {"SO1": 1, "SO2": 1})
    write_bronze_file(2020, {"SO2": 2, "SO3": 2})
    assert loads.load_changed_files(warehouse).gold.facts.rows == 3
    assert loads.load_changed_files(warehouse) is None
    write_bronze_file(2019, {"SO1": 7, "SO2": 7, "SO4": 7})
    assert loads.load_changed_files(warehouse).silver.rows_read == 3

    facts_df = warehouse.gold.facts.read().select("sales_order_number", "quantity")
    assert dict(facts_df.collect()) == {"SO1": 7, "SO2": 2, "SO3": 2, "SO4": 7}
    updated_df = warehouse.silver.read().filter("modified_ts > created_ts")
    assert [row["sales_order_number"] for row in collect_records(updated_df)] == ["SO1"]


def test_incremental_load_detects_files_with_older_or_equal_mtime(warehouse):
    bronze_dir = Path(warehouse.bronze_folder.removeprefix("file:"))
    bronze_dir.mkdir()

    def write_bronze_file(name: str, order: str, hour: int) -> None:
        (bronze_dir / name).write_bytes(
            csv_bytes(f"{order},1,2020-01-01,Ana,,Cap,1,1,0")
        )
        os.utime(bronze_dir / name, (0, utc(2022, 1, 1, hour).timestamp()))

    write_bronze_file("kept.csv", "SO1", 12)
    write_bronze_file("replaced.csv", "SO2", 12)
    loads.load_changed_files(warehouse)
    write_bronze_file("older's 100%.csv", "SO3", 11)
    write_bronze_file("equal.csv", "SO4", 12)
    write_bronze_file("replaced.csv", "SO5", 10)
    report = loads.load_changed_files(warehouse)
    assert (report.silver.rows_read, report.gold.facts.rows) == (3, 5)


def test_single_line_upsert_rewrites_small_fraction_of_rows(
    spark, data_root, warehouse
):
    lines_df = read_table(spark, str(data_root / "sf0.1"), "order_lines")
    counts_before = loads.load_delivery(warehouse, lines_df, utc(2022, 1, 1)).gold.facts
    tables = (warehouse.silver, warehouse.gold.facts)
    files_before = [set(table.read().inputFiles()) for table in tables]
    order_number = lines_df.dropna().first().sales_order_number
    counts_after = load_test_delivery(
        warehouse, 2, make_order_line(order_number, 999), only_changed=True
    ).gold.facts

    assert (
        counts_after.rows - counts_before.rows,
        counts_after.revenue - counts_before.revenue,
    ) == (1, 108)
    for table, files in zip(tables, files_before, strict=True):
        rewritten_df = spark.read.parquet(
            *map(unquote, set(table.read().inputFiles()) - files)
        )
        assert rewritten_df.count() < counts_before.rows / 5


def test_cutoff_and_header_options_propagate_to_all_layers_and_checks(
    spark, inbox, warehouse
):
    options = {"cutoff": date(2020, 3, 1), "header": False}
    report = loads.load_warehouse(spark, inbox, warehouse.root, **options)
    new_file = Path(warehouse.bronze_folder.removeprefix("file:")) / "2021.csv"
    new_file.write_text("SO7,1,2020-01-01,Ana,,Cap,1,1,0")
    loads.load_changed_files(warehouse, **options)

    assert report.silver.rows_read == 11
    assert warehouse.silver.read().filter("is_flagged").count() == 6
    flag_checks_df = (
        warehouse.table("quality_checks").read().filter("check_name = 'wrong_flag'")
    )
    assert to_multiset(flag_checks_df.select("violations")) == {(0,): 2}


def test_validated_load_reconciles_line_counts_and_is_idempotent(tmp_path, warehouse):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    valid_line = "SO1,1,2019-07-01,Ana,,Cap,1,10,1"
    (source_dir / "a.csv").write_bytes(
        csv_bytes(valid_line, "SO2,x,2019-07-01,Ana,,,1,10,1")
    )
    (source_dir / "b.csv").write_bytes(
        csv_bytes(valid_line, "SO3,1,2020-01-01,,,Cap,2,10,0")
    )
    (source_dir / "c.csv").touch()
    for day in (1, 2):
        assert to_multiset(
            load_validated(warehouse, str(source_dir), utc(2022, 1, day))
        ) == {
            ("a.csv", 2, 1, 1, 0, 0, None): 1,
            ("b.csv", 2, 0, 0, 2, 1, 31): 1,
            ("c.csv", 0, 0, 0, 0, 0, None): 1,
        }
    quarantined_df = (
        warehouse.table("line_quarantine").read().select("file_name", "reasons")
    )
    assert to_multiset(quarantined_df) == {
        ("a.csv", "no_sales_order_line_number,no_item"): 1
    }

    null_date_df = create_df(
        warehouse.spark, ORDER_LINES, [make_order_line("SO9", order_date=None)]
    )
    silver.merge_lines(null_date_df, warehouse.silver)
    with pytest.raises(QualityGateError):
        load_validated(warehouse, str(source_dir))
    assert warehouse.gold.facts.read().count() == 2


def test_repair_writes_audit_trail_and_is_idempotent(spark, awkward_export):
    warehouse = Warehouse.scratch(spark, awkward_export, *REPAIRED_TABLES)
    for summary in collect_records(repair_warehouse(warehouse)):
        original_df = read_table(spark, awkward_export, summary["table_name"])
        audit_df = warehouse.table(f"{summary['table_name']}_repairs").read()
        assert (
            sum(row["copies_removed"] for row in collect_records(audit_df))
            == summary["rows_removed"]
            > 0
        )
        audited_counts = {
            row[1:]: row[0]
            for row in to_multiset(audit_df.select("copies", *original_df.columns))
        }
        assert audited_counts.items() <= to_multiset(original_df).items()

    removed_products_df = warehouse.table("gold_products_repairs").read()
    assert warehouse.gold.facts.read().join(removed_products_df, "product_id").isEmpty()
    assert to_multiset(
        repair_warehouse(warehouse).select("rows_corrected", "rows_removed")
    ) == {(0, 0): 4}


def test_history_supports_point_in_time_queries(spark, warehouse):
    exports = [(1, 5), (2, 5), (3, 6), (4, 5)]
    lines = [
        make_order_line(exported_ts=utc(2021, 1, day), quantity=quantity)
        for day, quantity in exports
    ]
    table = warehouse.table(history.HISTORY_TABLE)
    history.write_history(create_df(spark, ORDER_LINES, lines), table)
    timestamps = [
        utc(2020, 1, 1),
        utc(2021, 1, 2, 23),
        utc(2021, 1, 3),
        utc(2030, 1, 1),
    ]
    snapshots = [
        history.get_lines_as_of(table, ts).select("version", "quantity")
        for ts in timestamps
    ]
    assert [list(to_multiset(df)) for df in snapshots] == [
        [],
        [(1, 5)],
        [(2, 6)],
        [(3, 5)],
    ]


def test_incremental_load_does_not_rewrite_unaffected_shards(warehouse):
    load_test_delivery(
        warehouse, 1, make_order_line("SO5"), make_order_line("SO700000005")
    )
    tables = (warehouse.silver, warehouse.gold.facts)
    files_before = [set(table.read().inputFiles()) for table in tables]
    load_test_delivery(warehouse, 2, make_order_line("SO700000006"), only_changed=True)
    for table, files in zip(tables, files_before, strict=True):
        (unchanged_file,) = files & set(table.read().inputFiles())
        assert "shard=0" in unchanged_file and table.read().count() == 3


def test_new_surrogate_keys_do_not_collide_with_orphaned_facts_in_other_shards(
    warehouse,
):
    load_test_delivery(warehouse, 1, make_order_line("SO5"))
    for dimension in (warehouse.gold.customers, warehouse.gold.products):
        dimension.replace(dimension.read().limit(0))
    load_test_delivery(warehouse, 2, make_order_line("SO700000005"), only_changed=True)
    orphaned_fact, new_fact = (
        warehouse.gold.facts.read().orderBy("sales_order_number").collect()
    )
    assert all(new_fact[column] > orphaned_fact[column] for column in ID_COLUMNS)


def test_max_id_lookup_does_not_scan_summarized_shards(warehouse):
    load_test_delivery(warehouse, 1, make_order_line("SO5"))
    fact_table = warehouse.gold.facts
    totals_table = warehouse.table("gold_facts_totals")
    expected = to_multiset(fact_table.read().select(*ID_COLUMNS))
    original_totals_df = totals_table.read()
    totals_table.replace(original_totals_df.drop(*ID_COLUMNS))
    assert to_multiset(get_max_id_candidates(fact_table)) == expected

    totals_table.replace(original_totals_df)
    for uri in fact_table.read().inputFiles():
        # Corrupt the file so that any attempt to read it fails.
        Path(unquote(urlparse(uri).path)).write_bytes(b"not a table")
    assert to_multiset(get_max_id_candidates(fact_table)) == expected


def test_summary_has_one_row_per_shard_and_refreshes_stale_totals(warehouse):
    fact_table = warehouse.gold.facts
    totals_table = warehouse.table("gold_facts_totals")

    def collect_shard_totals() -> list[tuple]:
        return sorted(
            map(
                tuple,
                totals_table.read().select("fact_shard", "rows", "revenue").collect(),
            )
        )

    load_test_delivery(warehouse, 1, make_order_line("SO5"), make_order_line("SO70005"))
    load_test_delivery(warehouse, 2, make_order_line("SO70006"), only_changed=True)
    assert collect_shard_totals() == [(0, 1, 108), (7, 2, 216)]

    fact_table.replace(fact_table.read().filter("sales_order_number != 'SO5'"))
    assert count_facts(fact_table) == gold.FactCounts(2, 0, 216)
    load_test_delivery(warehouse, 3, make_order_line("SO80001"), only_changed=True)
    assert collect_shard_totals() == [(7, 2, 216), (8, 1, 108)]


def test_shards_are_monotonic_in_order_number_and_bounded(spark, tmp_path):
    Warehouse(spark, str(tmp_path), shard_digits=8)
    with pytest.raises(ValueError, match="span 8 digits"):
        Warehouse(spark, str(tmp_path), shard_digits=5)
    table = Warehouse(spark, str(tmp_path)).silver
    expected_shards = {
        None: 0,
        "SO": 0,
        "SO0099999999": 0,
        "SO100000000": 1,
        "SO999999999999": 9999,
        "SO1000000000000": 11000,
        "SO123456789012345": 31234,
        "SO" + "9" * 40: 89999,
    }
    orders_df = create_df(
        spark,
        "sales_order_number string",
        [(order_number,) for order_number in expected_shards],
    )
    assert dict(orders_df.select("*", order_shard(table)).collect()) == expected_shards


@pytest.mark.parametrize("old_name", [None, "DATE_KEY"])
def test_schema_upgrade_populates_date_key_only_for_loaded_rows(
    spark, warehouse, old_name
):
    load_test_delivery(
        warehouse,
        1,
        make_order_line("SO1"),
        make_order_line("SO2", order_date=date(2020, 1, 1)),
    )
    legacy_tables = GoldTables(
        spark, warehouse.database, dates="old_dates", facts="old_facts"
    )
    for source, target in (
        (warehouse.gold.dates, legacy_tables.dates),
        (warehouse.gold.facts, legacy_tables.facts),
    ):
        df = source.read().drop("date_key").withColumn("note", lit("kept"))
        target.replace(
            df.withColumn(old_name, lit(None).cast("int")) if old_name else df
        )
    silver.merge_lines(
        create_df(spark, ORDER_LINES, [make_order_line()]),
        warehouse.silver,
        utc(2022, 1, 2),
    )

    def load_and_get_added_columns():
        return gold.load_gold(
            spark, warehouse.silver.location, legacy_tables, utc(2022, 1, 2)
        ).added_columns

    assert load_and_get_added_columns() == (
        [] if old_name else ["old_dates.date_key", "old_facts.date_key"]
    )
    assert load_and_get_added_columns() == []
    for table in (legacy_tables.dates, legacy_tables.facts):
        assert to_multiset(
            table.read_by_name().select("order_date", "date_key", "note")
        ) == {
            (date(2020, 3, 1), 20200301, None): 1,
            (date(2020, 1, 1), None, "kept"): 1,
        }


def test_flag_cutoff_is_configurable(spark):
    cutoff = date(2020, 3, 2)
    lines_df = create_df(
        spark,
        ORDER_LINES,
        [make_order_line(), make_order_line("SO2", order_date=cutoff)],
    )
    silver_df = silver.to_silver_rows(lines_df, utc(2022, 1, 1), cutoff)
    assert set(to_multiset(silver_df.select("sales_order_number", "is_flagged"))) == {
        ("SO1", True),
        ("SO2", False),
    }


def test_validation_accepts_or_quarantines_every_line(spark, awkward_export, warehouse):
    lines_df = read_table(spark, awkward_export, "order_lines")
    valid_table = warehouse.table("passing")
    quarantine_table = warehouse.table("quarantine")
    validate_lines(lines_df, valid_table, quarantine_table)
    assert to_multiset(valid_table.read()) + to_multiset(
        quarantine_table.read().drop("reasons")
    ) == to_multiset(lines_df)


def test_gold_load(spark, export):
    facts_df = queries.gold_load(spark, export)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS), queries_sql.GOLD_LOAD_WITHOUT_IDS, export
    )
    customers_by_key = {
        (c["customer_name"], c["email"]): c
        for c in read_exported_table(export, "gold_customers")
    }
    used_ids = [
        row["customer_id"] or 0
        for row in [
            *customers_by_key.values(),
            *read_exported_table(export, "gold_facts"),
        ]
    ]
    for fact in collect_records(facts_df.dropna(subset="email")):
        if existing_customer := customers_by_key.get(
            (fact["customer_name"], fact["email"])
        ):
            assert fact["customer_id"] == existing_customer["customer_id"]
        else:
            assert fact["customer_id"] > max(0, *used_ids)


def test_gold_first_load(spark, export):
    facts_df = queries.gold_first_load(spark, export)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS), queries_sql.GOLD_FIRST_LOAD_WITHOUT_IDS, export
    )
    assert_ids_match_natural_keys(facts_df)


def test_full_load(spark, export, tmp_path):
    files = [
        (name, file_info[-1])
        for name, file_info in get_expected_bronze_files(export).items()
    ]
    facts_df = queries.warehouse_full_load(spark, export)
    reference_export = write_export(tmp_path, bronze_files=files)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS),
        queries_sql.FACTS_OF_FILES_WITHOUT_IDS,
        reference_export,
    )
    assert_ids_match_natural_keys(facts_df)


def test_catch_up(spark, export, tmp_path):
    # Add suffixes so that each ingested file sorts directly after the existing file of the same name.
    existing_files = [
        tuple(row.values()) for row in read_exported_table(export, "bronze_files")
    ]
    files = [
        (f"{name}\t1.csv", data)
        for name, data in existing_files
        if name.lower().endswith(".csv")
    ]
    files += [
        (f"{name}\t2.csv", file_info[-1])
        for name, file_info in get_expected_bronze_files(export).items()
    ]
    facts_df = queries.warehouse_catch_up(spark, export)
    reference_export = write_export(tmp_path, bronze_files=files)
    assert_matches_sql(
        facts_df.drop(*ID_COLUMNS),
        queries_sql.FACTS_OF_FILES_WITHOUT_IDS,
        reference_export,
    )
    assert_ids_match_natural_keys(facts_df)


@pytest.mark.parametrize(
    ("query", "sql", "id_column"),
    [
        (
            queries.customer_dimension_load,
            queries_sql.CUSTOMER_DIMENSION_WITHOUT_NEW_IDS,
            ID_COLUMNS[0],
        ),
        (
            queries.product_dimension_load,
            queries_sql.PRODUCT_DIMENSION_WITHOUT_NEW_IDS,
            ID_COLUMNS[1],
        ),
    ],
    ids=ID_COLUMNS,
)
def test_dimension_load(spark, export, query, sql, id_column):
    dimension_df = query(spark, export)
    assert_matches_sql(dimension_df.drop(id_column), sql, export)
    id_pairs = [
        (row[id_column], row["stored_id"]) for row in collect_records(dimension_df)
    ]
    max_stored_id = max([0] + [stored_id or 0 for _, stored_id in id_pairs])
    assert len(dict(id_pairs)) == len(id_pairs)
    assert all(
        assigned_id > max_stored_id if stored_id is None else assigned_id == stored_id
        for assigned_id, stored_id in id_pairs
    )
