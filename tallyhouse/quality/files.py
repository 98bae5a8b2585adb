"""Validate Bronze files to detect malformed data that a permissive read turns into nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from tallyhouse.functions.nulls import any_of
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import ORDER_FIELDS
from tallyhouse.sources import order_csv
from tallyhouse.sources.files import list_csv_file_names
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import Table

_DEFECT_TYPES = ("short", "long", "invalid")


def _field_count(column: str) -> Column:
    outside_quotes = regexp_replace(column, '"[^"]*"', "")
    return length(outside_quotes) - length(replace(outside_quotes, lit(","))) + 1


def _with_failure_reasons(lines: DataFrame) -> DataFrame:
    """Add a reasons column listing the defects in raw_text; it is empty for valid lines."""
    raw_values = [col("_fields")[name] for name in ORDER_FIELDS.names]
    typed_values = order_csv.cast_order_fields(raw_values).values()
    defects = {
        "short": col("_count") < len(ORDER_FIELDS),
        "long": col("_count") > len(ORDER_FIELDS),
        "invalid": any_of(
            (raw != "") & typed.isNull()
            for raw, typed in zip(raw_values, typed_values, strict=True)
        ),
    }
    temp_columns = {
        "_fields": order_csv.split_line("raw_text"),
        "_count": _field_count("raw_text"),
    }
    return (
        lines.withColumns(temp_columns)
        .withColumn("reasons", concat_matching_names(defects))
        .drop(*temp_columns)
    )


def validate_files(
    spark: SparkSession, bronze_folder: str, quarantine_table: Table
) -> DataFrame:
    """Return one row per CSV file with its header status and short, long and invalid line counts.

    Overwrites `quarantine_table` with the malformed lines, recording file_name, raw_text, reasons
    and the number of copies in that file.
    """
    is_header = col("is_first") & (col("raw_text") == order_csv.HEADER)
    lines = _with_failure_reasons(order_csv.read_raw_lines(spark, bronze_folder))
    malformed_text = when(col("reasons") != "", col("raw_text")).alias("raw_text")
    line_counts = materialize(
        lines.groupBy("file_name", malformed_text, "reasons").agg(
            count_if(~is_header).alias("copies"), bool_or(is_header).alias("has_header")
        )
    )
    malformed_lines = line_counts.filter(isnotnull("raw_text") & (col("copies") > 0))
    quarantine_table.replace(malformed_lines.drop("has_header"))
    empty_file_defaults = {"copies": lit(0), "has_header": lit(False)}
    all_files = list_csv_file_names(spark, bronze_folder).withColumns(
        empty_file_defaults
    )

    def count_lines_with(defect: str) -> Column:
        return F.sum(when(col("reasons").contains(defect), col("copies")).otherwise(0))

    return (
        union_by_name([line_counts, all_files])
        .groupBy("file_name")
        .agg(
            bool_or("has_header").alias("has_header"),
            F.sum("copies").alias("data_lines"),
            *[
                count_lines_with(defect).alias(f"{defect}_lines")
                for defect in _DEFECT_TYPES
            ],
        )
    )
