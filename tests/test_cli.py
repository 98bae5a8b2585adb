"""End-to-end CLI tests, from download to reporting, using synthetic orders."""

import pytest
from pyspark.errors import PythonException

from tallyhouse.cli import main
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.monitors import customer_activity
from tests.support import to_multiset, csv_bytes, zip_bytes

FIRST_ARCHIVE = zip_bytes(
    ("2020.csv", csv_bytes('SO1,1,2020-03-01,Ana Lima,a@x.test,"Cap, M",2,10,1.5'))
)
SECOND_ARCHIVE = zip_bytes(
    ("2021.csv", csv_bytes("SO2,1,2021-03-01,Rui,r@x.test,Tent,1,100,0"))
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_workflow(spark, tmp_path, run):
    source_zip = tmp_path / "orders.zip"
    archive_dir = tmp_path / "archives"
    root = tmp_path / "root"
    source_zip.write_bytes(FIRST_ARCHIVE)
    assert source_zip.as_uri() in run("fetch", archive_dir, source_zip.as_uri())
    run("load", archive_dir, root, "--allow", 0)
    run("publish", root)

    assert "21.50" in run("report", root, "sales_totals")
    assert "202003" in run(
        "summarize", root, "Qtd", "--by", "Mês-Ano", "--where", "Tamanho=M"
    )
    assert "Faturamento, Ana Lima: 21.50 BRL." in run(
        "ask", root, "faturamento de Ana Lima"
    )

    assert "2020.csv" in run("strict-load", root, "--cutoff", "2021-01-01")
    assert "gold_facts" in run("repair", root)
    assert "SO1" in run("history", root)
    assert "SO1" not in run("history", root, "--as-of", "2001-01-01")
    assert "21.5" in run(
        "compare", root, ":Fev-2020", "202003", "Faturamento", "--by", "Tamanho"
    )

    run("--output", tmp_path / "out", "report", root, "sales_by_size")
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == {
        ("Cap", "M", 21.5, 2, 1.0): 1
    }


def test_per_layer_commands_then_incremental_load(spark, tmp_path, run):
    archive_dir = tmp_path / "archives"
    root = tmp_path / "root"
    archive_dir.mkdir()
    (archive_dir / "1.zip").write_bytes(FIRST_ARCHIVE)
    assert "2020.csv" in run("bronze", archive_dir, root)
    run("--run-time", "2022-01-01", "silver", root, "--cutoff", "2020-06-01")
    run("gold", root)
    assert "SO1" in run("report", root, "flagged_orders_audit")

    (archive_dir / "2.zip").write_bytes(SECOND_ARCHIVE)
    run("catch-up", archive_dir, root)
    assert "121.50" in run("report", root, "sales_totals")
    run("gold", root, "--changed-since", "2022-01-02")
    run("backfill", root)
    assert "121.50" in run("report", root, "sales_totals")
    assert "2021.csv" in run("report", root, "dedup_report")

    warehouse = Warehouse(spark, str(root))
    superseded_dirs = tuple(run("superseded", root).split())
    active_files = [
        uri.replace("file://", "file:")
        for uri in warehouse.gold.facts.read().inputFiles()
    ]
    assert any("gold_facts" in directory for directory in superseded_dirs)
    assert not any(uri.startswith(superseded_dirs) for uri in active_files)

    run("monitor", root)
    assert set(
        to_multiset(warehouse.table("daily_revenue").read().select("revenue"))
    ) == {(21.5,), (100,)}
    assert to_multiset(customer_activity(warehouse).select("order_count")) == {(1,): 2}


def test_failed_download_writes_no_archive(tmp_path, run):
    with pytest.raises(PythonException, match="URLError"):
        run("fetch", tmp_path / "archives", (tmp_path / "missing.zip").as_uri())
    assert not list(tmp_path.rglob("*.zip"))
