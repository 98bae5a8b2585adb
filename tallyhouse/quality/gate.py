"""Quality gate: checks that order lines must pass before promotion to the next layer."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.functions.dates import AUDIT_CUTOFF, flag_before, utc_run_time
from tallyhouse.functions.nulls import all_of, any_null, differs
from tallyhouse.schemas import AMOUNT_FIELDS, LINE_KEY
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when a layer exceeds the violation threshold, so the next layer is not written."""


@dataclass(frozen=True)
class Check:
    """A data quality rule, its rationale, and an aggregate that counts its violations per key."""

    name: str
    reason: str
    violations: Column


def build_order_checks(columns: list[str], cutoff: date = AUDIT_CUTOFF) -> list[Check]:
    """Build the order line checks for the given columns; raw lines have no flag to check."""
    checks = [
        Check(
            "null_key",
            "A line without its full key cannot be told from other lines or corrected later.",
            count_if(any_null(*LINE_KEY)),
        ),
        Check(
            "repeated_key",
            "Every extra row of a key becomes another fact and inflates revenue.",
            F.count("*") - 1,
        ),
        Check(
            "null_date",
            "An undated sale is missing from every report by period.",
            count_if(isnull("order_date")),
        ),
        Check(
            "null_item",
            "A sale without an item is missing from every report by product.",
            count_if(isnull("item")),
        ),
        Check(
            "null_amount",
            "Without quantity, price and tax a line has no value, so revenue is understated.",
            count_if(any_null(*AMOUNT_FIELDS)),
        ),
    ]
    flag_check = Check(
        "wrong_flag",
        "Auditors select by the flag, so it must agree with the order date.",
        count_if(differs("is_flagged", flag_before("order_date", cutoff))),
    )
    return [*checks, flag_check] if "is_flagged" in columns else checks


def run_checks(
    orders: DataFrame, allowed_violations: int = 0, cutoff: date = AUDIT_CUTOFF
) -> DataFrame:
    """Run all checks in one scan and return a row for each; gate_passed is true if all pass."""
    checks = build_order_checks(orders.columns, cutoff)
    counts = {"rows_checked": F.count("*")} | {
        check.name: check.violations for check in checks
    }
    totals = (
        orders.groupBy(*LINE_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in counts])
    )
    gate_passed = all_of(col(check.name) <= allowed_violations for check in checks)
    results = [
        struct(
            lit(check.name).alias("check_name"),
            "rows_checked",
            col(check.name).alias("violations"),
            (col(check.name) <= allowed_violations).alias("passed"),
            gate_passed.alias("gate_passed"),
            lit(check.reason).alias("reason"),
        )
        for check in checks
    ]
    return totals.select(inline(array(*results)))


def record_checks(
    orders: DataFrame,
    results_table: Table,
    layer: str,
    run_time: datetime | None = None,
    allowed_violations: int = 0,
    cutoff: date = AUDIT_CUTOFF,
) -> bool:
    """Run the checks on a layer, append the results to a table, and return whether all passed."""
    run_metadata = [
        lit(utc_run_time(run_time)).alias("run_time"),
        lit(layer).alias("layer"),
    ]
    results = results_table.append(
        run_checks(orders, allowed_violations, cutoff).select(*run_metadata, "*")
    )
    failures = results.filter(~col("passed")).collect()
    for failure in failures:
        log.warning(
            "%s: %d rows fail %s", layer, failure.violations, failure.check_name
        )
    return not failures
