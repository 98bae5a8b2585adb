"""Strict load that quarantines invalid lines and reconciles line counts for every source file."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse.functions.dates import AUDIT_CUTOFF, utc_run_time
from tallyhouse.functions.measures import revenue
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.lines import filter_modified_since
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.plans.loads import load_gold_if_valid
from tallyhouse.plans.silver import merge_lines
from tallyhouse.quality.gate import QualityGateError
from tallyhouse.schemas import CUSTOMER_KEY, LINE_KEY, ORDER_FIELDS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import list_csv_file_names
from tallyhouse.sources.order_csv import parse_lines, read_raw_lines
from tallyhouse.sources.storage import staged
from tallyhouse.sources.warehouse import Warehouse

_REQUIRED_COLUMNS = [name for name in ORDER_FIELDS.names if name not in CUSTOMER_KEY]


def load_validated(
    warehouse: Warehouse,
    bronze_folder: str,
    run_time: datetime | None = None,
    cutoff: date = AUDIT_CUTOFF,
    header: bool = True,
) -> DataFrame:
    """Load all CSV files in a folder through to Gold and return a per-file load summary.

    Lines with a missing or invalid value in any field but name and email go to line_quarantine,
    with their raw text and failure reasons. Silver is flagged and then checked using `cutoff`; if
    a check fails, `QualityGateError` is raised and Gold is left unchanged. The summary is written
    to load_account and contains no PII. Both line_quarantine and load_account are overwritten, so
    reruns create no duplicates.
    """
    spark, run_time = warehouse.spark, utc_run_time(run_time)
    is_valid = col("reasons") == ""
    checked_lines = (
        parse_lines(read_raw_lines(spark, bronze_folder), header)
        .withColumn(
            "reasons",
            concat_matching_names(
                {f"no_{name}": isnull(name) for name in _REQUIRED_COLUMNS}
            ),
        )
        .withColumn("raw_text", when(~is_valid, col("raw_text")))
    )
    summary_table = warehouse.table("load_account")
    with staged(checked_lines) as lines:
        run_concurrently(
            spark,
            lambda: warehouse.table("line_quarantine").replace(lines.filter(~is_valid)),
            lambda: merge_lines(
                lines.filter(is_valid), warehouse.silver, run_time, cutoff
            ),
        )
        if not load_gold_if_valid(warehouse, run_time, cutoff=cutoff):
            raise QualityGateError(
                "Gold was not loaded; the failed checks are in quality_checks"
            )
        outcomes = [
            list_csv_file_names(spark, bronze_folder),
            lines.select("file_name", "reasons"),
        ]
        summary_table.replace(
            _summarize_outcomes_by_file(
                union_by_name([*outcomes, *_read_load_outcomes(warehouse, run_time)])
            )
        )
    return summary_table.read()


def _read_load_outcomes(warehouse: Warehouse, run_time: datetime) -> list[DataFrame]:
    """Return this run's Silver and Gold rows, each with its source file name."""
    orders = filter_modified_since(warehouse.silver.read(), run_time)
    lineage = orders.select(*LINE_KEY, "file_name", lit(True).alias("is_fact"))
    facts = lookup(warehouse.gold.facts.read(), lineage, LINE_KEY, "inner")
    return [
        orders.select("file_name", "is_flagged"),
        facts.select("file_name", "is_fact", "sales_amount"),
    ]


def _summarize_outcomes_by_file(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("file_name").agg(
        count("reasons").alias("lines_read"),
        count_if(col("reasons") != "").alias("lines_quarantined"),
        (count_if(col("reasons") == "") - count("is_flagged")).alias(
            "lines_superseded"
        ),
        count("is_fact").alias("fact_rows"),
        count_if("is_flagged").alias("flagged_rows"),
        revenue(),
    )
