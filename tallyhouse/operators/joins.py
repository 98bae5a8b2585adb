"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    equal_null,
    lit,
    shiftright,
)

from tallyhouse.functions.nulls import all_of, any_null

_MAX_BROADCAST_ROWS = 500_000
_PREFILTER_SLOTS = 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a `table` with at most one row per key: 'left', 'inner', 'semi' or 'anti'.

    Spark broadcasts the table if it is small enough. Otherwise it shuffles both sides and splits
    skewed partitions across tasks, but only if the join does not share a shuffle with an adjacent
    aggregation on the same key. Null-safe equality partitions differently from any aggregation, so
    it is used even when nulls must not match. In that case, null keys are filtered out of the
    table first.
    """
    if not nulls_match:
        table = table.filter(~any_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in `other`. Both sides may contain duplicate keys."""
    return lookup(
        rows, other.select(*keys).distinct(), keys, "semi", nulls_match=nulls_match
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`, using null-safe equality."""
    return lookup(rows, other.select(*keys).distinct(), keys, "anti", nulls_match=True)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table unless it exceeds the row limit."""
    return broadcast(table) if table.count() <= _MAX_BROADCAST_ROWS else table


def prefilter_by_hash(rows: DataFrame, other: DataFrame, key_hash: Column) -> DataFrame:
    """Keep the rows whose 64-bit `key_hash` may occur in `other`, without shuffling them.

    Reduces the large side before an exact join. Each key in `other` sets two bits in a Bloom filter
    of bounded size. False positives increase as the filter fills, but there are no false negatives.
    """

    def bit(shift: int) -> Column:
        position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    slot = shiftright(key_hash, 12).bitwiseAND(_PREFILTER_SLOTS - 1)
    mask = bit(0).bitwiseOR(bit(6))
    bloom = other.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_seen"))
    probed = rows.withColumns({"_slot": slot, "_bits": mask}).join(
        broadcast(bloom), "_slot"
    )
    return probed.filter("_seen & _bits = _bits").drop("_slot", "_bits", "_seen")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
