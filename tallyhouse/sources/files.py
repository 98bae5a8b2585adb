"""DataFrame helpers for writing, listing and checksumming raw files on the executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    rlike,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.session import repartition_across_cores
from tallyhouse.sources.storage import Folder
from tallyhouse.sources.task_io import (
    iter_chunks,
    fingerprint,
    list_folder,
    open_file,
    get_original_name,
    put_file,
)

_RECORDS_PER_BATCH = 1024
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 64 << 10
_TASKS_PER_BUCKET = 256


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each partition as an iterator of dicts. Intended for one row per file."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches):
        results = iter(
            func(record for batch in batches for record in batch.to_pylist())
        )
        while records := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def repartition_by_bytes(
    files: DataFrame, *order_by: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition file metadata rows by size_bytes so each task processes about `task_bytes`.

    The partition count scales with total size, with at least one per core if there are enough
    files. Rows are hashed into buckets, each packed in `order_by` order, to avoid a
    single-partition sort.
    """
    cost = coalesce("size_bytes", lit(0)).cast("double") + _FILE_OPEN_COST_BYTES
    num_files, total_cost = files.agg(count("*"), coalesce(F.sum(cost), lit(1))).first()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(min(max(ceil(total_cost / task_bytes), num_cores), num_files), 1)
    num_buckets = ceil(num_tasks / _TASKS_PER_BUCKET)
    bucket = pmod(xxhash64(*order_by), lit(num_buckets))
    preceding_cost = (
        F.sum(cost).over(Window.partitionBy(bucket).orderBy(*order_by)) - cost
    )
    task_id = ((bucket / num_buckets + preceding_cost / total_cost) * num_tasks).cast(
        "int"
    )
    partitioned_files = (
        files.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
    return partitioned_files.sortWithinPartitions(*order_by)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests each file once, regardless of its age.

    By default, Spark skips files over a week older than the newest, which can exclude copied files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_file_metadata(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Return path, uri_name, modificationTime and length of matching files without opening them."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (
        reader.format("binaryFile").schema(schema).load(folder, pathGlobFilter=pattern)
    )
    uri_name = col("_metadata.file_name").alias("uri_name")
    return files.select("path", uri_name, "modificationTime", "length")


def is_csv_name(name: Column | str) -> Column:
    """Check whether the name ends in '.csv', case-insensitively."""
    return rlike(name, lit(r"\.[cC][sS][vV]\z"))


def write_files(files: DataFrame, folder: str, subfolder: Column | None = None) -> None:
    """Write each (file_name, file_bytes) row as a file in `folder`, or in a subfolder of it."""
    root = Folder(files.sparkSession, folder)
    root.make()
    target = (
        lit(root.uri) if subfolder is None else concat_ws("/", lit(root.uri), subfolder)
    )

    def write_partition(records):
        for record in records:
            put_file(record["folder"], record["file_name"], [record["file_bytes"]])
        return []

    df = files.select(target.alias("folder"), "file_name", "file_bytes")
    map_records(df, write_partition, build_schema(file_name=TEXT)).write.format(
        "noop"
    ).mode("append").save()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the file_name and path of every file in a flat folder, partitioned across all cores.

    Spark's built-in file sources skip empty files, which an inventory must include.
    """
    uri = Folder(spark, folder).uri

    def list_entries(_):
        for name in list_folder(uri):
            yield {
                "file_name": get_original_name(f"{uri}/{name}"),
                "path": f"{uri}/{name}",
            }

    listing = map_records(
        spark.range(1, numPartitions=1),
        list_entries,
        build_schema(file_name=TEXT, path=TEXT),
    )
    return repartition_across_cores(listing, "path")


def list_csv_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the file_name of every CSV file in a flat folder, including empty files."""
    return list_files(spark, folder).select("file_name").where(is_csv_name("file_name"))


def checksum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return file_name, size_bytes and sha256 for each file in a folder, using its stored bytes."""

    def checksum_partition(records):
        for record in records:
            yield record | fingerprint(iter_chunks(open_file(record["path"])))

    schema = build_schema(file_name=TEXT, size_bytes=LONG, sha256=TEXT)
    return map_records(list_files(spark, folder), checksum_partition, schema)
