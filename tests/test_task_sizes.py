"""Test that reports keep the number of rows per task bounded as tables grow."""

import re

from tallyhouse import session
from tallyhouse.reports import REPORTS
from tests.support import get_query_plan


def get_shuffle_task_counts(
    spark, monkeypatch, report_name: str, data_dir: str
) -> list[int]:
    """Return the task count of each shuffle sized by row count, at 100 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    query_plan = get_query_plan(REPORTS[report_name](spark, data_dir))
    return [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", query_plan)
    ]


def assert_task_count_scales_with_rows(
    spark, monkeypatch, data_root, report_name: str, expected_shuffles: int
):
    small_counts, large_counts = (
        get_shuffle_task_counts(spark, monkeypatch, report_name, str(data_root / scale))
        for scale in ("sf0.01", "sf0.1")
    )
    assert len(small_counts) == expected_shuffles
    assert all(
        large > 5 * small
        for small, large in zip(small_counts, large_counts, strict=True)
    )


def test_period_comparison_task_count_scales_with_rows(spark, monkeypatch, data_root):
    assert_task_count_scales_with_rows(
        spark, monkeypatch, data_root, "compare_named_periods", 2
    )


def test_subtotals_task_count_scales_with_rows(spark, monkeypatch, data_root):
    assert_task_count_scales_with_rows(
        spark, monkeypatch, data_root, "sales_subtotals", 2
    )


def test_subtotals_do_not_expand_facts_in_scan_stage(spark, generated_export):
    query_plan = get_query_plan(REPORTS["sales_subtotals"](spark, generated_export))
    scan_stage = query_plan.rpartition("REPARTITION_BY_NUM")[2]
    assert "Generate" not in scan_stage and "Expand" not in scan_stage
    scans = re.findall(r"FileScan parquet \[(.*?)\]", scan_stage)
    (customer_id_scan,) = [columns for columns in scans if "customer_id" in columns]
    assert (
        "sales_order_number" not in customer_id_scan
        and "sales_amount" not in customer_id_scan
    )


def test_denormalized_view_does_not_sort_facts_by_customer(spark, generated_export):
    query_plan = get_query_plan(
        REPORTS["semantic_model_publish"](spark, generated_export)
    )
    assert re.search(r"ShuffledHashJoin \[customer_id.*BuildRight", query_plan)
    assert "Sort [customer_id" not in query_plan


def test_key_violations_task_count_scales_with_rows(spark, monkeypatch, data_root):
    assert_task_count_scales_with_rows(
        spark, monkeypatch, data_root, "business_key_violations", 3
    )
