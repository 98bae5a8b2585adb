"""Helpers for building small test inputs and comparing results with reference SQL."""

import io
import zipfile
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.order_csv import HEADER


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_order_line(order="SO1", line=1, **overrides) -> dict:
    """Build a valid source order line for a fictional customer, with optional field overrides."""
    return {
        "sales_order_number": order,
        "sales_order_line_number": line,
        "order_date": date(2020, 3, 1),
        "customer_name": "Ana Lima",
        "email": "ana@example.com",
        "item": "Trail Bike, 42",
        "quantity": 1,
        "unit_price": Decimal("100"),
        "tax": Decimal("8"),
        "file_name": "2020.csv",
        "exported_ts": utc(2020, 3, 2),
    } | overrides


def _create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_create_arrow_table(schema, rows), schema)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def write_export(data_dir: Path, **tables: list) -> str:
    """Write all standard tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_exported_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def csv_bytes(*lines: str) -> bytes:
    return "".join(f"{line}\n" for line in (HEADER, *lines)).encode()


def zip_bytes(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for path, data in members:
            archive.writestr(path, data)
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset of tuples, rounding doubles to 12 significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {arrow_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_ids_match_natural_keys(facts_df: DataFrame) -> None:
    """Assert that surrogate keys are positive, map 1:1 to natural keys, and are null for null items."""
    rows = collect_records(facts_df)
    assert all((row["item"] is None) == (row["product_id"] is None) for row in rows)
    customers = {
        (row["customer_id"], (row["customer_name"], row["email"])) for row in rows
    }
    products = {
        (row["product_id"], row["item"]) for row in rows if row["item"] is not None
    }
    for pairs in (customers, products):
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({natural_key for _, natural_key in pairs})
        )
        assert all(surrogate_key > 0 for surrogate_key, _ in pairs)


def compute_bfs_distances(edges: list[tuple], start) -> dict:
    """Return hop counts from the start node using breadth-first search over undirected edges."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
