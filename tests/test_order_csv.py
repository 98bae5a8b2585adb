"""Test reading and validating order CSV files. The malformed lines are synthetic."""

import os
from datetime import date
from decimal import Decimal

from tallyhouse.quality.files import validate_files
from tallyhouse.sources.order_csv import HEADER, read_order_files
from tests.support import to_multiset, csv_bytes, collect_records, utc

VALID_LINE = 'SO1,1,2019-07-31," Ana ",a@example.com,"Bike, 42",-2,3.5,0.25'
MODIFIED_AT = utc(2020, 1, 2, 3)


def write_input_file(path, content: bytes) -> None:
    path.write_bytes(content)
    os.utime(path, (0, MODIFIED_AT.timestamp()))


def test_header_option_is_configurable(spark, tmp_path):
    write_input_file(tmp_path / "2019.csv", f"{VALID_LINE}\n{VALID_LINE}\n".encode())
    expected = ("SO1", 1, date(2019, 7, 31), " Ana ", "a@example.com", "Bike, 42", -2)
    expected += (Decimal("3.5"), Decimal("0.25"), "2019.csv", MODIFIED_AT)
    assert to_multiset(read_order_files(spark, str(tmp_path))) == {expected: 1}
    assert to_multiset(read_order_files(spark, str(tmp_path), header=False)) == {
        expected: 2
    }


def test_malformed_numbers_and_dates_are_parsed_as_null(spark, tmp_path):
    write_input_file(
        tmp_path / "2019.csv", csv_bytes('SO1,+1,2019-7,Ana,,Cap,1.0,"1,50",1e2')
    )
    expected = (
        "SO1",
        None,
        None,
        "Ana",
        None,
        "Cap",
        None,
        None,
        None,
        "2019.csv",
        MODIFIED_AT,
    )
    assert to_multiset(read_order_files(spark, str(tmp_path))) == {expected: 1}


def test_malformed_lines_do_not_affect_adjacent_lines(spark, tmp_path):
    malformed_lines = [
        b'SO2,1,,"open quote',
        b'SO3,1,,a\\",b',
        b"SO4,1,,\xff\xfe",
        b"SO5" + b",x" * 10**6,
    ]
    (tmp_path / "2019.csv").write_bytes(
        csv_bytes() + b"\n".join([*malformed_lines, VALID_LINE.encode()])
    )
    rows = collect_records(read_order_files(spark, str(tmp_path)))
    assert sorted(row["sales_order_number"] for row in rows) == [
        "SO1",
        "SO2",
        "SO3",
        "SO4",
        "SO5",
    ]


def test_reader_and_validation_both_count_whitespace_only_lines(
    spark, tmp_path, warehouse
):
    (tmp_path / "2019.csv").write_bytes(
        csv_bytes("  ", VALID_LINE, "", "\t", VALID_LINE)
    )
    report_df = validate_files(spark, str(tmp_path), warehouse.table("quarantine"))
    orders_df = read_order_files(spark, str(tmp_path)).select("sales_order_number")
    assert to_multiset(orders_df) == {("  ",): 1, ("\t",): 1, ("SO1",): 2}
    assert report_df.first().data_lines == 4


def test_amount_that_requires_rounding_is_invalid(spark, tmp_path):
    (tmp_path / "2019.csv").write_bytes(csv_bytes("SO1,1,,,,,1,1.23456,1.234500"))
    amounts_df = read_order_files(spark, str(tmp_path)).select("unit_price", "tax")
    assert to_multiset(amounts_df) == {(None, Decimal("1.2345")): 1}


def test_only_header_is_skipped_when_file_spans_partitions(
    spark, tmp_path, settings, warehouse
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "2019.csv").write_bytes(csv_bytes(*[VALID_LINE] * 300))
    assert read_order_files(spark, str(tmp_path)).count() == 300
    report_df = validate_files(spark, str(tmp_path), warehouse.table("quarantine"))
    assert to_multiset(report_df) == {("2019.csv", True, 300, 0, 0, 0): 1}


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path, warehouse):
    lines = [VALID_LINE, "SO2,x", "SO2,x", f"{VALID_LINE},", HEADER]
    (tmp_path / "2019.csv").write_bytes(csv_bytes(*lines))
    (tmp_path / "2020.csv").write_bytes(csv_bytes(VALID_LINE))
    validate_files(spark, str(tmp_path), warehouse.table("quarantine"))
    assert to_multiset(warehouse.table("quarantine").read()) == {
        ("2019.csv", "SO2,x", "short,invalid", 2): 1,
        ("2019.csv", f"{VALID_LINE},", "long", 1): 1,
        ("2019.csv", HEADER, "invalid", 1): 1,
    }
