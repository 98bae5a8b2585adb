"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Streaming state grows with order volume, so store it off-heap in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These settings affect performance only, not results.
SETTINGS = {
    # Adaptive query execution (AQE) splits skewed partitions caused by hot join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition fits this limit at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_SETTINGS,
    # Loads and micro-batches repeat the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}
# Approximate number of rows a task can sort or aggregate in a few hundred megabytes.
ROWS_PER_TASK = 400_000
MERGE_SETTINGS = {
    # A task writing to many shuffle partitions buffers its rows uncompressed, at over ten times
    # their Parquet size. Keep input partitions small to avoid spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A merge rewrites every affected shard.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This lets small jobs share the cluster instead of queueing. All steps finish before the first
    failure is raised, and each inherits the caller's job group, so cancellation still works.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_across_cores(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition small but expensive-to-process rows, such as file paths, across all cores.

    Spark's size-based partitioning would leave most cores idle.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)


def repartition_by_row_count(
    rows: DataFrame, size: int, *by: Column | str
) -> DataFrame:
    """Repartition for a workload of `size` rows, scaling partition count instead of partition size.

    By default, Spark sizes partitions by compressed bytes and caps their number at the session's
    shuffle partition count.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, size // ROWS_PER_TASK + 1), *by)
