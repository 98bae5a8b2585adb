"""Parse source order CSV files by column position with an explicit schema."""

from collections.abc import Collection, Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    try_url_decode,
    when,
    xxhash64,
)

from tallyhouse.schemas import (
    BOOLEAN,
    DATE,
    INT,
    ORDER_FIELDS,
    PRICE,
    TEXT,
    build_schema,
)
from tallyhouse.sources.catalog import sql_text
from tallyhouse.sources.files import build_file_stream_reader
from tallyhouse.sources.task_io import DIGEST_PREFIX, get_original_name

# Header row of a source file.
HEADER = "SalesOrderNumber,SalesOrderLineNumber,OrderDate,CustomerName,Email,Item,Quantity,UnitPrice,Tax"
CSV_GLOB = "*.[cC][sS][vV]"

# Required format for each type. Spark's CSV parser is more lenient (it reads '1,50' as 150 and
# '2019-7' as a date), so fields are read as strings, then validated and cast here.
# Amounts that would require rounding are invalid.
_VALID_PATTERNS_BY_TYPE = {
    INT: r"\A-?[0-9]+\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    PRICE: r"\A-?(?=\.?[0-9])[0-9]*+(\.[0-9]{0,4}+0*+)?\z",
}
_TEXT_FIELDS = build_schema(**dict.fromkeys(ORDER_FIELDS.names, TEXT))
# The parser fails the job on lines with thousands of fields, so strip extra fields from long lines.
_LONG_LINE_BYTES = 4096
_FIELD_PATTERN = '(?:"[^"]*+")?[^,]*+'
_ORDER_FIELDS_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{0,{len(ORDER_FIELDS) - 1}}}{_FIELD_PATTERN}"
)


def cast_order_fields(raw_values: list[Column]) -> dict[str, Column]:
    """Cast the nine order fields from strings. Empty, missing or invalid values become null."""
    fields = {}
    for column, raw_value in zip(ORDER_FIELDS, raw_values, strict=True):
        pattern = _VALID_PATTERNS_BY_TYPE.get(column.dataType)
        is_valid = raw_value.rlike(pattern) if pattern else raw_value != ""
        fields[column.name] = when(is_valid, raw_value.try_cast(column.dataType))
    return fields


def split_line(column: str) -> Column:
    """Parse a CSV line into a struct of the nine order fields as strings."""
    truncated = regexp_extract(column, _ORDER_FIELDS_PATTERN, 0)
    line = when(octet_length(column) > _LONG_LINE_BYTES, truncated).otherwise(
        col(column)
    )
    return from_csv(line, _TEXT_FIELDS.simpleString(), {"mode": "PERMISSIVE"})


def _unescaped_name() -> Column:
    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    uri_name = col("_metadata.file_name")
    stored_name = percent_decode(uri_name)
    return (
        when(~uri_name.contains("%"), uri_name)
        .when(stored_name.startswith("%"), percent_decode(substr(stored_name, lit(2))))
        .otherwise(stored_name)
    )


def _extract_raw_lines(scan: DataFrame) -> DataFrame:
    """Return a text scan's non-empty lines, using scan order to flag each file's first line.

    Spark's CSV source is avoided because it skips lines containing only spaces and treats the first
    remaining line as the header. The UDF receives a file hash per line, never the line's text.
    """

    def derive_origin(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch_hashes, digest_paths in batches:
            hashes = np.r_[previous_hash, batch_hashes.to_numpy()]
            is_first = (hashes[1:] != hashes[:-1]) & (hashes[1:] != 0)
            previous_hash = hashes[-1]
            paths = digest_paths.dictionary_encode()
            names = [
                get_original_name(unquote(path))
                for path in paths.dictionary.to_pylist()
            ]
            long_names = pa.array(names, pa.string()).take(paths.indices)
            yield pa.StructArray.from_arrays(
                [is_first, long_names], ["is_first", "long_name"]
            )

    path = col("_metadata.file_path")
    first_split_hash = when(
        col("_metadata.file_block_start") == 0, xxhash64(path)
    ).otherwise(0)
    is_digest = col("_metadata.file_name").startswith(quote(DIGEST_PREFIX, safe="="))
    origin_udf = arrow_udf(
        derive_origin, build_schema(is_first=BOOLEAN, long_name=TEXT)
    ).asNondeterministic()
    lines_with_origin = scan.select(
        col("value").alias("raw_text"),
        _unescaped_name().alias("file_name"),
        col("_metadata.file_modification_time").alias("exported_ts"),
        origin_udf(first_split_hash, when(is_digest, path)).alias("origin"),
    )
    file_name = coalesce("origin.long_name", "file_name").alias("file_name")
    lines = lines_with_origin.select(
        "raw_text", file_name, "exported_ts", "origin.is_first"
    )
    return lines.filter(col("raw_text") != "")


def read_raw_lines(
    spark: SparkSession, folder: str, uri_names: Collection[str] | None = None
) -> DataFrame:
    """Read all non-empty lines, including headers, of a folder's '*.csv' files (case-insensitive).

    Each row has raw_text, file_name, is_first (first line of its file) and exported_ts (the file's
    modification time). Large files are split across tasks. If `uri_names` is given (uri_name values
    from `read_file_metadata`), only those files are opened.
    """
    scan = spark.read.text(folder, pathGlobFilter=CSV_GLOB)
    if uri_names is not None:
        scan = scan.filter(
            f"_metadata.file_name IN ({', '.join(map(sql_text, ['', *uri_names]))})"
        )
    return _extract_raw_lines(scan)


def parse_lines(raw_lines: DataFrame, header: bool = True) -> DataFrame:
    """Prepend the nine typed order fields, dropping each file's first line if `header` is true."""
    lines = raw_lines.filter(~col("is_first")) if header else raw_lines
    fields = inline(array(split_line("raw_text")))
    parsed_lines = lines.select(fields, "file_name", "exported_ts", "raw_text")
    return parsed_lines.withColumns(
        cast_order_fields([col(name) for name in ORDER_FIELDS.names])
    )


def read_order_files(
    spark: SparkSession,
    folder: str,
    header: bool = True,
    uri_names: Collection[str] | None = None,
) -> DataFrame:
    """Read typed order lines with file_name and exported_ts, using `read_raw_lines`.

    If `header` is true, each file's first line is dropped regardless of its content. Empty lines
    and fields beyond the ninth are ignored; lines containing only spaces are kept.
    """
    return parse_lines(read_raw_lines(spark, folder, uri_names), header).drop(
        "raw_text"
    )


def stream_order_files(
    spark: SparkSession,
    folder: str,
    header: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream order lines as in `read_order_files`, reading each file once."""
    scan = build_file_stream_reader(spark, files_per_batch).text(
        folder, pathGlobFilter=CSV_GLOB
    )
    return parse_lines(_extract_raw_lines(scan), header).drop("raw_text")
