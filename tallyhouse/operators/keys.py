"""Surrogate keys for new dimension members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

_NUM_BUCKETS = 4096


def get_max_id(id_column: str, *tables: DataFrame) -> int:
    """Return the maximum id across the tables, or 0 if there is no positive id.

    Each table is filtered to ids above the current maximum. Pass the dimension first so that the
    fact table scan can skip nearly all row groups based on their statistics.
    """
    max_id = 0
    for table in tables:
        higher_ids = table.filter(col(id_column) > max_id).select(id_column)
        if max_row := higher_ids.orderBy(desc(id_column)).first():
            max_id = max_row[id_column]
    return max_id


def assign_surrogate_keys(
    members: DataFrame, natural_key: Sequence[str], id_column: str, id_offset: int = 0
) -> DataFrame:
    """Assign unique ids greater than `id_offset` to distinct dimension members.

    Members are hashed into buckets and numbered within each, and ids are interleaved across
    buckets. This needs one shuffle and no global sort, and leaves only small gaps. The ids depend
    only on the members, so they are deterministic across task retries and cluster sizes.
    """
    bucket = pmod(xxhash64(*natural_key), lit(_NUM_BUCKETS))
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy(*natural_key)).cast("long")
    )
    return members.withColumn(
        id_column, (row_num - 1) * _NUM_BUCKETS + bucket + (id_offset + 1)
    )
