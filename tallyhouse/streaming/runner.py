"""Start streaming queries that write to the warehouse through `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import STATE_SETTINGS, with_defaults
from tallyhouse.sources.warehouse import Warehouse


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint.

    By default it processes all available data and stops, which suits scheduled runs. Set `every`
    to a trigger interval, such as '5 minutes', to keep it running. The state store is RocksDB
    unless the session configures another provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with with_defaults(df.sparkSession, STATE_SETTINGS):
        return (
            df.writeStream.queryName(f"{warehouse.database}_{name}")
            .option("checkpointLocation", warehouse.checkpoint(name))
            .outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
