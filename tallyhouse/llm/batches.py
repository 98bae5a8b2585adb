"""Running numpy code over Arrow batches of bounded size: by row, by batch or by small group."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# One list or array for each column of a result, all of one length.
Columns = Sequence[Sequence]

_SLICE_BYTES = 8 << 20


def encode_utf8(column: str) -> Column:
    """A text as its UTF-8 bytes; null counts as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def as_texts(column: pa.Array) -> Iterator[str]:
    """The values of a `utf8` column one at a time; bytes that are not UTF-8 become U+FFFD."""
    return (bytes(value).decode(errors="replace") for value in column)


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that is no part of any of the caller's column names."""
    name = f"_{stem}"
    taken = " ".join(rows.columns).lower()
    while name in taken:
        name += "_"
    return name


def uniform(*values: Column | str) -> Column:
    """A number from [0, 1) that looks random but is the same when a task runs again."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for each of the sizes in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed, schema=schema)


def with_computed_columns(
    rows: DataFrame, value: Column, schema: str, compute: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns of `schema`, in place of any of those names, computed from `value`.

    Only `value` crosses to Python, and `compute` gets it a few megabytes at a time.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            step = ceil(len(batch) / (1 + batch.nbytes // _SLICE_BYTES))
            for start in range(0, len(batch), step):
                columns = compute(batch.slice(start, step))
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    run.__name__ = compute.__name__
    # Without this mark, a later filter on a new column would compute it a second time.
    computed = arrow_udf(run, fields).asNondeterministic()(value)
    holder = unique_column_name(rows, "computed")
    unpacked = {name: col(holder)[name] for name in fields.names}
    return rows.withColumn(holder, computed).withColumns(unpacked).drop(holder)


def _map_partitions(
    rows: DataFrame,
    schema: str,
    name: str,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(filter(len, batches)):
            yield _to_record_batch(columns, arrow_schema)

    run.__name__ = name
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Turn each batch of rows into any number of rows of `schema`."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from convert(batch)

    return _map_partitions(rows, schema, convert.__name__, each)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    convert: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
) -> DataFrame:
    """Call `convert(batch, bounds)` on many whole groups at once; `bounds` lie between groups.

    Keys must not be null, and the caller sees to it that no group is large.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            starts = _find_group_starts(batch, keys)
            if len(starts) > 1:
                yield from convert(batch.slice(0, starts[-1]), starts)
            unfinished = [batch.slice(starts[-1])]
        for batch in unfinished:
            yield from convert(batch, np.array([0, len(batch)]))

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys)
    return _map_partitions(grouped, schema, convert.__name__, each)


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
    changed = np.any(
        [change.to_numpy(zero_copy_only=False) for change in changes], axis=0
    )
    return np.flatnonzero(np.r_[True, changed])
