"""Test warehouse tables: atomic writes, partial rewrites and catalog registration."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.operators.merge import replace_by_key
from tallyhouse.schemas import INT, TEXT, build_schema
from tallyhouse.sources import tables
from tallyhouse.sources.storage import ScratchFolder, staged
from tallyhouse.sources.tables import read_location
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, create_df

TABLE_SCHEMA = build_schema(key=INT, value=TEXT)


def merge(table, *rows):
    batch_df = create_df(table.spark, TABLE_SCHEMA, list(rows))
    shard_col = (col("key") / 10).cast("int")
    return table.merge(
        batch_df,
        lambda target_df, source_df: replace_by_key(target_df, source_df, ["key"]),
        shard_col,
    )


def assert_table_rows_equal(table, *rows):
    expected = dict.fromkeys(rows, 1)
    assert to_multiset(table.read()) == expected
    assert to_multiset(table.read_by_name()) == expected
    assert (
        to_multiset(read_location(table.spark, table.location, table.read().schema))
        == expected
    )


def test_merge_rewrites_only_affected_shards(warehouse):
    table = warehouse.table("t")
    merge(table, (1, "a"), (11, "b"), (12, "c"))
    before_df = table.read()
    rewritten_df = merge(table, (11, "B"), (21, "d"))

    assert_table_rows_equal(table, (1, "a"), (11, "B"), (12, "c"), (21, "d"))
    assert set(to_multiset(rewritten_df)) == {(11, "B"), (12, "c"), (21, "d")}
    assert set(to_multiset(before_df)) == {(1, "a"), (11, "b"), (12, "c")}
    unchanged_files = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert (
        unchanged_files
        == {uri for uri in before_df.inputFiles() if "shard=0" in uri}
        != set()
    )
    assert [Path(folder).name for folder in table.superseded_folders()] == ["shard=1"]


def test_merge_writes_one_file_per_shard(warehouse):
    table = warehouse.table("t")
    rows = [(key, "a") for key in range(0, 400, 5)]
    merge(table, *rows)
    assert_table_rows_equal(table, *rows)
    assert len(table.read().inputFiles()) == 40


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df(spark, TABLE_SCHEMA, [(1, "a"), (2, "b")]))
    failing_col = when(col("key") == 2, raise_error("stop")).otherwise("changed")
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().withColumn("value", failing_col))
    assert_table_rows_equal(table, (1, "a"), (2, "b"))


def test_replace_with_empty_dataframe_truncates_table(spark, warehouse):
    table = warehouse.table("t")
    merge(table, (1, "a"))
    table.replace(create_df(spark, TABLE_SCHEMA, []))
    assert_table_rows_equal(table)
    assert len(table.superseded_folders()) == 1


def test_replayed_append_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table("t")
    for batch_id, row in [(0, (1, "a")), (1, (2, "first try")), (1, (2, "b"))]:
        table.append(create_df(spark, TABLE_SCHEMA, [row]), batch_id)
    assert_table_rows_equal(table, (1, "a"), (2, "b"))


def test_appends_are_compacted_at_threshold(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_MOST_APPENDS", 3)
    table = warehouse.table("t")
    for batch_id, key in [(0, 1), (1, 1), (2, 2), (3, 9), (3, 3)]:
        table.append(
            create_df(spark, TABLE_SCHEMA, [(key, "a")]),
            batch_id,
            lambda df: df.distinct(),
        )
    assert_table_rows_equal(table, (1, "a"), (2, "a"), (3, "a"))


def test_external_data_is_read_in_place_and_never_modified(spark, tmp_path, warehouse):
    source_dir = tmp_path / "existing"
    create_df(spark, TABLE_SCHEMA, [(1, "a"), (11, "b")]).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}

    table = warehouse.table("t")
    table.adopt(str(source_dir), TABLE_SCHEMA)
    assert_table_rows_equal(table, (1, "a"), (11, "b"))
    assert all("existing" in uri for uri in table.read().inputFiles())
    merge(table, (1, "A"))
    assert_table_rows_equal(table, (1, "A"), (11, "b"))
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_table_data_persists_after_catalog_entry_is_dropped(spark, warehouse):
    merge(warehouse.table("t"), (1, "a"), (11, "b"))
    spark.sql(f"DROP TABLE {warehouse.database}.t")
    table = Warehouse(spark, warehouse.root).table("t")
    merge(table, (2, "c"))
    assert_table_rows_equal(table, (1, "a"), (11, "b"), (2, "c"))


def test_copied_warehouse_reads_its_own_files(spark, tmp_path, warehouse):
    merge(warehouse.table("t"), (1, "a"))
    copied_root = shutil.copytree(
        warehouse.root.removeprefix("file:"), tmp_path / "copy"
    )
    table = Warehouse(spark, str(copied_root)).table("t")
    table.register()
    assert_table_rows_equal(table, (1, "a"))
    assert all(
        uri.startswith(copied_root.as_uri()) for uri in table.read().inputFiles()
    )


def test_stale_catalog_is_fully_resynced_after_crash(warehouse, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    table = warehouse.table("t")
    merge(table, (1, "a"), (11, "b"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.entry, "point_at_folders", simulate_crash)
        merge(table, (1, "A"))
    merge(table, (11, "B"))
    assert_table_rows_equal(table, (1, "A"), (11, "B"))


def test_single_external_file_is_read_in_place_and_retained_after_append(
    spark, tmp_path, warehouse
):
    source_file = tmp_path / "rows.parquet"
    pq.write_table(create_df(spark, TABLE_SCHEMA, [(1, "a")]).toArrow(), source_file)
    table = warehouse.table("t")
    table.adopt(str(source_file), TABLE_SCHEMA)
    assert table.read_by_name().inputFiles() == [source_file.as_uri()]
    table.append(create_df(spark, TABLE_SCHEMA, [(2, "b")]))
    assert_table_rows_equal(table, (1, "a"), (2, "b"))
    assert source_file.exists()


def test_unrelated_table_with_same_name_is_not_overwritten(spark, warehouse):
    create_df(spark, TABLE_SCHEMA, [(1, "theirs")]).write.saveAsTable(
        f"{warehouse.database}.t"
    )
    with pytest.raises(FileExistsError):
        merge(warehouse.table("t"), (1, "ours"))
    assert to_multiset(spark.table(f"{warehouse.database}.t")) == {(1, "theirs"): 1}


def test_conflicting_concurrent_write_is_rejected(spark, warehouse):
    table = warehouse.table("t")
    merge(table, (1, "a"))

    def merge_with_concurrent_write(target_df, batch_df):
        merge(table, (2, "faster"))
        return target_df.unionByName(batch_df)

    with pytest.raises(FileExistsError):
        table.merge(
            create_df(spark, TABLE_SCHEMA, [(3, "slower")]),
            merge_with_concurrent_write,
            lit(0),
        )
    assert_table_rows_equal(table, (1, "a"), (2, "faster"))


def test_add_missing_columns_is_case_insensitive(warehouse):
    table = warehouse.table("t")
    merge(table, (1, "a"))
    assert table.add_missing_columns(build_schema(VALUE=TEXT, extra=INT)) == ["extra"]
    assert table.add_missing_columns(build_schema(Extra=INT)) == []
    assert_table_rows_equal(table, (1, "a", None))


def test_warehouse_rejects_database_with_different_root(spark, tmp_path, warehouse):
    with pytest.raises(ValueError, match="not at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_scratch_folder_uses_checkpoint_dir_and_staging_cleans_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert checkpoint_dir in ScratchFolder(spark, "test").uri
    with staged(create_df(spark, TABLE_SCHEMA, [(1, "a")])) as staged_df:
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
