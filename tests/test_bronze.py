"""Tests for Bronze archive ingestion, compared with local extraction of the same archives."""

import hashlib
import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.plans import queries
from tallyhouse.plans.bronze import audit_sources, load_bronze
from tallyhouse.sources import task_io
from tallyhouse.sources.files import repartition_by_bytes
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.queries import stream_archives_to_bronze
from tests.support import (
    to_multiset,
    read_exported_table,
    collect_records,
    utc,
    write_export,
    zip_bytes,
)


def unpack(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, RuntimeError):
        return None


def get_expected_bronze_files(export: str) -> dict[str, tuple[int, int, str, bytes]]:
    """Map each expected Bronze file name to its archive ID, position, member path and content."""
    files = {}
    for archive in sorted(
        read_exported_table(export, "order_archives"), key=lambda row: row["archive_id"]
    ):
        for position, (path, data) in enumerate(
            unpack(archive["zip_bytes"]) or [], start=1
        ):
            if path.lower().endswith(".csv"):
                files[path.rpartition("/")[2]] = (
                    archive["archive_id"],
                    position,
                    path,
                    data,
                )
    return files


def compute_size_and_digest(data: bytes) -> tuple[int, str]:
    return len(data), hashlib.sha256(data).hexdigest()


def test_batch_load_writes_expected_files(spark, export):
    existing_rows = read_exported_table(export, "bronze_files")
    existing_files = {
        row["file_name"]: (None, 0, None, row["file_bytes"]) for row in existing_rows
    }
    expected = {
        (name, archive_id, path, *compute_size_and_digest(data)): 1
        for name, (archive_id, _, path, data) in (
            existing_files | get_expected_bronze_files(export)
        ).items()
    }
    assert to_multiset(queries.bronze_load(spark, export)) == expected


def test_streaming_load_writes_expected_files(spark, export):
    expected = {
        (name, archive_id, *compute_size_and_digest(data)): 1
        for name, (archive_id, _, _, data) in get_expected_bronze_files(export).items()
    }
    assert to_multiset(stream_archives_to_bronze(spark, export)) == expected


def test_member_listing(spark, export):
    landed_members = {
        file_info[:2] for file_info in get_expected_bronze_files(export).values()
    }
    expected = {}
    for archive in read_exported_table(export, "order_archives"):
        archive_id = archive["archive_id"]
        members = unpack(archive["zip_bytes"])
        if members is None:
            expected[archive_id, 0, None, None, None, "unreadable"] = 1
        for position, (path, data) in enumerate(members or [], start=1):
            if path.lower().endswith(".csv"):
                status = (
                    "landed"
                    if (archive_id, position) in landed_members
                    else "superseded"
                )
            else:
                status = "directory" if path.endswith("/") else "not_csv"
            expected[
                archive_id, position, path, path.rpartition("/")[2], len(data), status
            ] = 1
    assert to_multiset(queries.archive_member_listing(spark, export)) == expected


def test_change_preview(spark, export):
    existing_files = {
        row["file_name"]: row["file_bytes"]
        for row in read_exported_table(export, "bronze_files")
    }
    expected = {
        name: ("untouched", None, len(data), None)
        for name, data in existing_files.items()
    }
    for name, (archive_id, _, _, data) in get_expected_bronze_files(export).items():
        if name not in existing_files:
            expected[name] = ("new", archive_id, None, len(data))
        else:
            change_type = "identical" if existing_files[name] == data else "overwritten"
            expected[name] = (
                change_type,
                archive_id,
                len(existing_files[name]),
                len(data),
            )
    preview_df = queries.bronze_change_preview(spark, export)
    assert to_multiset(preview_df) == {
        (name, *change): 1 for name, change in expected.items()
    }


def test_change_preview_compares_bytes_not_sizes(spark, tmp_path):
    content = zip_bytes(("a.csv", b"1"), ("b.csv", b"2"))
    archive = (1, "https://shop.example/orders.zip", utc(2022, 1, 1), content)
    files = [("a.csv", b"1"), ("b.csv", b"3")]
    export_dir = write_export(tmp_path, order_archives=[archive], bronze_files=files)
    changes_df = queries.bronze_change_preview(spark, export_dir).select(
        "file_name", "change_type"
    )
    assert set(to_multiset(changes_df)) == {
        ("a.csv", "identical"),
        ("b.csv", "overwritten"),
    }


def test_source_audit(spark, export):
    archives_by_url = {}
    for archive in read_exported_table(export, "order_archives"):
        archives_by_url.setdefault(archive["source_url"], []).append(
            unpack(archive["zip_bytes"])
        )
    expected = {}
    for url, archives in archives_by_url.items():
        paths = [path for members in archives for path, _ in members or []]
        names = sorted(
            {p.rpartition("/")[2] for p in paths if p.lower().endswith(".csv")}
        )
        counts = len(archives), archives.count(None), len(names)
        expected[(url, queries.REHEARSAL_TIME, *counts, tuple(names))] = 1
    assert to_multiset(queries.ingest_audit_log(spark, export)) == expected


def test_source_audit_keeps_earlier_runs(spark, awkward_export, warehouse):
    archives_df = read_table(spark, awkward_export, "order_archives")
    audit_table = warehouse.table("audit")
    first_run = to_multiset(audit_sources(archives_df, audit_table, utc(2022, 1, 1)))
    second_run = to_multiset(audit_sources(archives_df, audit_table, utc(2022, 1, 2)))
    assert len(first_run + second_run) == 6
    assert to_multiset(audit_table.read_by_name()) == first_run + second_run


def test_load_is_audited_idempotent_and_prevents_path_traversal(
    spark, tmp_path, warehouse
):
    inbox_dir = tmp_path / "inbox"
    bronze_dir = tmp_path / "deep" / "bronze"
    inbox_dir.mkdir()
    (inbox_dir / "orders.zip").write_bytes(
        zip_bytes(("b.csv", b"old"), ("../../a.csv", b"escape"))
    )
    (inbox_dir / "2_orders.ZIP").write_bytes(zip_bytes(("x/b.csv", b"newer")))
    (inbox_dir / "10_orders.zip").write_bytes(
        zip_bytes(("b.csv", b"lost"), ("y/b.csv", b"newest"))
    )
    # Simulate a failed download.
    (inbox_dir / "11_orders.zip").write_bytes(b"<html>Not found</html>")

    for day in (1, 2):
        report = load_bronze(
            spark,
            str(inbox_dir),
            str(bronze_dir),
            warehouse.database,
            utc(2022, 1, day),
        )
        assert (report.files_loaded, report.unreadable_count) == (2, 1)
        assert [row["file_name"] for row in collect_records(report.inventory)] == [
            "a.csv",
            "b.csv",
        ]
        written_files = {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
        assert written_files == {
            bronze_dir / "a.csv": b"escape",
            bronze_dir / "b.csv": b"newest",
        }
        assert len(list(bronze_dir.iterdir())) == 2

    assert to_multiset(warehouse.table("bronze_audit").read()) == {
        (utc(2022, 1, day), str(inbox_dir), 2, 1): 1 for day in (1, 2)
    }
    assert to_multiset(warehouse.table("bronze_unreadable").read()) == {
        (11, f"file:{inbox_dir}/11_orders.zip", "BadZipFile", utc(2022, 1, day)): 1
        for day in (1, 2)
    }


def test_load_listing_and_audit_agree_on_overlong_file_names(spark, tmp_path):
    names = ["2020.csv", f"_{'ç' * 45}.csv", "n" * 300 + ".csv"]
    content = zip_bytes(*[(name, b"1") for name in names])
    export_dir = write_export(
        tmp_path, order_archives=[(1, "shop", utc(2022, 1, 1), content)]
    )
    landed_df = queries.archive_member_listing(spark, export_dir).filter(
        "status = 'landed'"
    )
    assert to_multiset(queries.bronze_load(spark, export_dir).select("file_name")) == {
        (n,): 1 for n in names
    }
    assert sorted(row["base_name"] for row in collect_records(landed_df)) == names
    assert queries.ingest_audit_log(spark, export_dir).first().file_names == names


@pytest.mark.parametrize("count", [200, 6000])
def test_repartition_by_bytes_balances_partition_sizes(spark, count):
    size_mb = when(col("id") % 10 == 0, 55).otherwise(5)
    members_df = spark.range(count).withColumn("size_bytes", size_mb * 2**20)
    repartitioned_df = repartition_by_bytes(members_df, "id", task_bytes=100 * 2**20)
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id())
        .sum("size_bytes")
        .collect()
    ]
    assert (
        len(partition_sizes) == pytest.approx(count / 10, rel=0.1)
        and max(partition_sizes) < 300 * 2**20
    )


def test_interrupted_copy_preserves_existing_file_and_removes_temp_file(tmp_path: Path):
    def truncated_stream():
        yield b"new"
        raise EOFError

    (tmp_path / "a.csv").write_bytes(b"old")
    with pytest.raises(EOFError):
        task_io.put_file(f"file:{tmp_path}", "a.csv", truncated_stream())
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"old"]


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path: Path):
    with pytest.raises(task_io.StorageError) as exc_info:
        with task_io.open_archive(f"file:{tmp_path}/missing.zip"):
            pass
    assert not isinstance(exc_info.value, task_io.ARCHIVE_ERRORS)


@pytest.mark.parametrize(
    "name", ["2019 é.csv", "_a.csv", ".csv", "%41.csv", "a:b.csv", "..", "a\nb"]
)
def test_encoded_file_names_round_trip_and_are_not_hidden(name):
    encoded_name = task_io.encode_file_name(name)
    assert task_io.get_original_name(encoded_name) == name
    assert not encoded_name.startswith(("_", ".")) and not set(encoded_name) & set(
        ":/\n"
    )
