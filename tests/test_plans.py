"""Test the physical plans that the jobs rely on for large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tallyhouse.lines import get_latest_lines
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import replace_by_key, rework_keys, update_or_insert
from tallyhouse.reports import REPORTS
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Partition size thresholds scaled down for the test data.
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("operation", "brings"),
    [(lookup, "attribute"), (replace_by_key, "value"), (update_or_insert, "value")],
)
@pytest.mark.parametrize("hot_key", [-1, None])
def test_skewed_key_is_split_across_partitions(
    spark, settings, operation, brings, hot_key
):
    settings(NO_BROADCASTS | SMALL_PARTITIONS)
    key_col = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    target_df = spark.range(90_000, numPartitions=16).select(
        key_col, xxhash64("id").alias("value")
    )
    batch_df = (
        spark.range(3000).groupBy(col("id").alias("key")).agg(F.max("id").alias(brings))
    )

    result_df = operation(target_df, batch_df, ["key"])
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("value"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 6000


def test_deduplication_applies_partial_limit_before_single_shuffle(
    spark, plan, generated_export
):
    query_plan = plan(
        get_latest_lines(read_table(spark, generated_export, "order_lines"))
    )
    _, before_shuffle = query_plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fact_consistency_check", 0),
        ("cleaning_rule_impact", 1),
        ("sales_by_customer", 2),
        ("silver_change_preview", 2),
        ("sales_by_period", 3),
        ("monthly_revenue_from_raw", 3),
    ],
)
def test_shuffle_count(spark, settings, plan, generated_export, name, shuffles):
    settings(NO_BROADCASTS)
    assert plan(REPORTS[name](spark, generated_export)).count("Exchange") == shuffles


def test_metric_requests_shuffle_unaggregated_facts_once(
    spark, settings, plan, generated_export
):
    settings(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    query_plan = plan(REPORTS["answer_metric_requests"](spark, generated_export))
    plan_tokens = " ".join(
        re.findall(r"\bExchange|Aggregate|FileScan|gold_facts", query_plan)
    )
    assert plan_tokens.count("Exchange FileScan gold_facts") == 1


def test_small_batch_is_merged_without_shuffling_target(spark, plan):
    target_df = spark.range(10**9).selectExpr("id AS key", "id AS value")
    batch_df = materialize(spark.range(5).selectExpr("id AS key", "id AS value"))
    assert "SortMergeJoin" not in plan(
        rework_keys(target_df, batch_df, ["key"], lambda df: df)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plan, generated_export):
    query_plan = plan(
        REPORTS["customer_sales_in_month"](spark, generated_export), "formatted"
    )
    assert "EqualTo(email," in query_plan and "EqualTo(yyyymm,201908)" in query_plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_key,", query_plan)
    assert "unit_price" not in query_plan and "customer_name" not in query_plan


@pytest.mark.parametrize("package", ["analytics", "quality", "semantic"])
def test_reports_avoid_cross_joins_and_python_udfs(
    spark, plan, awkward_export, package
):
    for name, report in REPORTS.items():
        if package in report.__module__:
            query_plan = plan(report(spark, awkward_export))
            assert not re.search("Cartesian|NestedLoop|EvalPython", query_plan), name
