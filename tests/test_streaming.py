"""Test streams with out-of-order data, restarts, and replay of written but uncommitted batches."""

import os
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.schemas import ORDER_LINES, SILVER_ORDERS
from tallyhouse.session import STATE_SETTINGS
from tallyhouse.sources.files import write_files
from tallyhouse.sources.order_csv import read_order_files, stream_order_files
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import layers, monitors, queries, queries_sql
from tallyhouse.streaming.replay import replay_table
from tests.support import (
    assert_ids_match_natural_keys,
    assert_matches_sql,
    to_multiset,
    csv_bytes,
    create_df,
    make_order_line,
    collect_records,
    utc,
    zip_bytes,
)


def simulate_crash_before_commit(warehouse, stream_name: str) -> None:
    """Delete the latest checkpoint commit, as if the stream crashed after writing that batch."""
    commits_dir = (
        Path(warehouse.checkpoint(stream_name).removeprefix("file:")) / "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def rows_read(query) -> int:
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_bronze_to_silver_stream_matches_sql(spark, export):
    orders_df = queries.stream_bronze_to_silver(spark, export)
    without_timestamps_df = orders_df.drop("created_ts", "modified_ts")
    assert_matches_sql(
        without_timestamps_df, queries_sql.STREAMED_SILVER_WITHOUT_TIMES, export
    )
    assert all(
        row["created_ts"] <= row["modified_ts"] for row in collect_records(orders_df)
    )


def test_bronze_files_are_streamed_once_regardless_of_name(
    spark, awkward_export, warehouse
):
    write_files(
        read_table(spark, awkward_export, "bronze_files"), warehouse.bronze_folder
    )
    lines_df = stream_order_files(spark, warehouse.bronze_folder)
    monitors.track_deliveries(lines_df, warehouse).awaitTermination()
    streamed_count = sum(
        row["line_count"]
        for row in collect_records(warehouse.table("delivery_monitor").read())
    )
    assert streamed_count == read_order_files(spark, warehouse.bronze_folder).count()


def test_silver_to_gold_stream_matches_sql(spark, export):
    facts_df = queries.stream_silver_to_gold(spark, export)
    without_ids_df = facts_df.drop("customer_id", "product_id")
    assert_matches_sql(without_ids_df, queries_sql.STREAMED_GOLD_WITHOUT_IDS, export)
    assert_ids_match_natural_keys(facts_df)


def test_multi_file_replay_reads_in_place_and_resumes_from_checkpoint(
    spark, awkward_export, tmp_path, warehouse
):
    lines_df = read_table(spark, awkward_export, "order_lines")
    lines_df.repartition(7).write.parquet(str(tmp_path / "order_lines.parquet"))
    streams = []

    def start_stream(df):
        streams.append(monitors.track_deliveries(df, warehouse))
        return streams[-1]

    replay_table(spark, str(tmp_path), "order_lines", start_stream)
    assert len(streams) == 3 and len({stream.id for stream in streams}) == 1
    assert (
        all(map(rows_read, streams))
        and sum(map(rows_read, streams)) == lines_df.count()
    )
    assert str(tmp_path) in streams[0].lastProgress.sources[0].description
    counts_df = warehouse.table("delivery_monitor").read()
    assert_matches_sql(counts_df, queries_sql.STREAM_DELIVERY_MONITOR, awkward_export)


def test_stream_uses_rocksdb_state_store_in_unconfigured_session(
    spark, awkward_export, warehouse
):
    unconfigured_session = spark.newSession()
    for key in STATE_SETTINGS:
        unconfigured_session.conf.unset(key)
    lines_df = unconfigured_session.readStream.schema(ORDER_LINES).parquet(
        f"{awkward_export}/order_lines*"
    )
    stream = monitors.track_customers(lines_df, warehouse)
    stream.awaitTermination()
    assert "rocksdbSstFileSize" in stream.lastProgress.stateOperators[0].customMetrics
    assert not any(unconfigured_session.conf.get(key, None) for key in STATE_SETTINGS)


def test_late_archive_does_not_overwrite_higher_precedence_files(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream() -> int:
        return rows_read(layers.archives_to_bronze(str(input_dir), warehouse))

    (input_dir / "9.zip").write_bytes(zip_bytes(("a.csv", b"nine")))
    run_stream()
    (input_dir / "1.zip").write_bytes(zip_bytes(("a.csv", b"one"), ("b.csv", b"one")))
    (input_dir / "2.zip").write_bytes(b"made-up damage")
    os.utime(input_dir / "1.zip", (0, utc(2001, 1, 1).timestamp()))
    run_stream()
    simulate_crash_before_commit(warehouse, "bronze")
    assert run_stream() > 0 and run_stream() == 0

    bronze_dir = Path(warehouse.bronze_folder.removeprefix("file:"))
    assert {p.name: p.read_bytes() for p in bronze_dir.iterdir()} == {
        "a.csv": b"nine",
        "b.csv": b"one",
    }
    audit_df = warehouse.table("bronze_batch_audit").read()
    assert to_multiset(audit_df.select("files_loaded", "unreadable_archives")) == {
        (1, ()): 1,
        (1, ("2.zip",)): 1,
    }


def test_silver_stream_preserves_created_ts_and_ignores_replays(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_file(year: int) -> dict:
        (input_dir / f"{year}.csv").write_bytes(
            csv_bytes(f"SO1,1,2020-01-01,Ana,,Cap,{year},1,0")
        )
        layers.bronze_to_silver(str(input_dir), warehouse).awaitTermination()
        (row,) = collect_records(warehouse.silver.read())
        return row

    initial_row = ingest_file(2020)
    assert ingest_file(2019) == initial_row
    updated_row = ingest_file(2021)
    assert updated_row["quantity"] == 2021
    assert (
        initial_row["created_ts"]
        == updated_row["created_ts"]
        < updated_row["modified_ts"]
    )
    simulate_crash_before_commit(warehouse, "silver")
    assert ingest_file(2021) == updated_row


def test_silver_changes_propagate_to_gold(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for year in (2021, 2020):
        lines = [
            f"{order},1,2020-01-01,Ana,,Cap,{year},1,0"
            for order in ("SO1", f"SO{year}")
        ]
        (input_dir / f"{year}.csv").write_bytes(csv_bytes(*lines))
        layers.bronze_to_silver(
            str(input_dir), warehouse, pass_on_changes=True
        ).awaitTermination()
    layers.silver_to_gold(
        layers.silver_changes(warehouse), warehouse
    ).awaitTermination()
    facts_df = warehouse.gold.facts.read().select("sales_order_number", "quantity")
    assert to_multiset(facts_df) == {
        ("SO1", 2021): 1,
        ("SO2020", 2020): 1,
        ("SO2021", 2021): 1,
    }


@pytest.mark.parametrize(
    ("start", "schema", "stream", "tables"),
    [
        (monitors.track_daily_revenue, ORDER_LINES, "daily_revenue", ["daily_revenue"]),
        (
            monitors.track_deliveries,
            ORDER_LINES,
            "delivery_monitor",
            ["delivery_monitor"],
        ),
        (
            monitors.track_customers,
            ORDER_LINES,
            "customer_activity",
            ["customer_activity_changes"],
        ),
        (
            layers.silver_to_gold,
            SILVER_ORDERS,
            "gold",
            ["gold_customers", "gold_facts"],
        ),
    ],
    ids=["daily_revenue", "delivery_monitor", "customer_activity", "gold"],
)
def test_batch_replay_is_idempotent(
    spark, tmp_path, warehouse, start, schema, stream, tables
):
    input_dir = str(tmp_path / "inbox")

    def run_stream() -> list:
        assert (
            rows_read(
                start(spark.readStream.schema(schema).parquet(input_dir), warehouse)
            )
            > 0
        )
        return [to_multiset(warehouse.table(name).read()) for name in tables]

    def ingest_lines(*lines: dict) -> list:
        create_df(spark, schema, list(lines)).write.mode("append").parquet(input_dir)
        return run_stream()

    first_snapshot = ingest_lines(make_order_line(modified_ts=utc(2021, 1, 1)))
    newer_metadata = {"file_name": "2021.csv", "modified_ts": utc(2021, 2, 1)}
    second_snapshot = ingest_lines(
        make_order_line(order_date=date(2020, 5, 5), **newer_metadata),
        make_order_line("SO2", email="b@x.test", **newer_metadata),
    )
    assert second_snapshot != first_snapshot
    simulate_crash_before_commit(warehouse, stream)
    assert run_stream() == second_snapshot
