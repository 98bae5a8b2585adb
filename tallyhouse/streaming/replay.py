"""Replay stored input through a streaming query for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.files import build_file_stream_reader, write_files
from tallyhouse.sources.storage import Folder, ScratchFolder
from tallyhouse.sources.tables import read_table, table_location

NUM_DELIVERIES = 3


def replay_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay a table in several batches through the query created by `start_query`.

    The query stops after each delivery and restarts for the next. A folder with enough Parquet
    files is streamed in place by widening a glob filter on each run. Any other source is first
    split into deliveries.
    """
    df = read_table(spark, folder, table_name)
    source = Folder(spark, table_location(spark, folder, table_name))
    file_names = sorted(source.names("*.parquet")) if source.exists() else []
    if len(file_names) < num_deliveries:
        replay_rows(df, start_query, num_deliveries)
        return
    bounds = [
        file_names[len(file_names) * i // num_deliveries]
        for i in range(1, num_deliveries)
    ]
    for glob_filter in [*map(_build_glob_before, bounds), "*"]:
        reader = build_file_stream_reader(spark).schema(df.schema)
        start_query(
            reader.parquet(source.uri, pathGlobFilter=glob_filter)
        ).awaitTermination()


def _build_glob_before(limit: str) -> str:
    """Build a glob for names that sort lexicographically before `limit`, excluding its prefixes."""
    chars = [char if char.isalnum() else f"\\{char}" for char in limit]
    patterns = [
        f"{''.join(chars[:i])}[!{char}-\uffff]*" for i, char in enumerate(chars)
    ]
    return f"{{{','.join(patterns)}}}"


def replay_rows(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows, in no particular order, through the query created by `start_query`."""
    spark = df.sparkSession
    scratch = ScratchFolder(spark, "replay")
    delivery_id = pmod(xxhash64(*df.columns), lit(num_deliveries))
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        f"{scratch.uri}/waiting"
    )

    def resume_query(input_path: str) -> StreamingQuery:
        return start_query(
            build_file_stream_reader(spark).schema(df.schema).parquet(input_path)
        )

    _replay_deliveries(scratch, num_deliveries, resume_query)


def replay_files(
    files_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay (file_name, file_bytes) rows as files under the path passed to `start_query`."""
    scratch = ScratchFolder(files_df.sparkSession, "replay")
    delivery_id = pmod(xxhash64("file_name"), lit(num_deliveries))
    write_files(
        files_df, f"{scratch.uri}/waiting", format_string("delivery=%d", delivery_id)
    )
    _replay_deliveries(scratch, num_deliveries, start_query)


def _replay_deliveries(
    scratch: ScratchFolder,
    num_deliveries: int,
    resume_query: Callable[[str], StreamingQuery],
) -> None:
    """Move one delivery at a time to the input folder and run the query until it terminates."""
    scratch.make("inbox")
    for delivery_id in range(num_deliveries):
        scratch.make(f"waiting/delivery={delivery_id}")
        scratch.rename(f"waiting/delivery={delivery_id}", f"inbox/{delivery_id}")
        resume_query(f"{scratch.uri}/inbox/*").awaitTermination()
