"""Join-based upserts. Key matching is null-safe, so rerunning a load never adds a row twice."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct

from tallyhouse.functions.nulls import all_of
from tallyhouse.operators.joins import union_by_name, semi_join, anti_join


def update_or_insert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert the batch: update matching stored rows and insert rows with new keys.

    The batch must have one row per key. Its values overwrite stored ones even when null; only the
    `keep` columns and columns missing from the batch are preserved. Uses a left join and an anti
    join because Spark cannot split skewed partitions in a full outer join. Both joins use the same
    projection of the batch, so it is shuffled only once.
    """
    value_cols = [name for name in batch.columns if name not in keys]
    incoming = batch.select(
        *[col(key).alias(f"_new_{key}") for key in keys],
        struct(*value_cols).alias("_new"),
    )
    join_condition = all_of(equal_null(key, f"_new_{key}") for key in keys)
    updated = stored.join(incoming, join_condition, "left")
    inserted = incoming.join(stored.select(*keys).distinct(), join_condition, "anti")

    latest = coalesce("_new", struct(*value_cols))
    updates = {name: latest[name] for name in value_cols if name not in keep}
    return union_by_name(
        [
            updated.withColumns(updates).select(stored.columns),
            inserted.select(*[col(f"_new_{key}").alias(key) for key in keys], "_new.*"),
        ]
    )


def replace_by_key(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete stored rows whose key is in the batch, then insert the batch, including duplicates."""
    return union_by_name([anti_join(stored, batch, keys), batch])


def rework_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    rework: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform the stored rows whose key is in the batch with `rework`, keeping all other rows.

    If the batch is small enough to broadcast, unaffected rows are neither shuffled nor sorted.
    """
    affected = semi_join(stored, batch, keys, nulls_match=True)
    return union_by_name([anti_join(stored, batch, keys), rework(affected)])


def find_new_keys(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `df` that are not in `stored`, treating null as a regular key."""
    all_keys = union_by_name(
        [df.select(*keys), stored.select(*keys, lit(True).alias("_is_stored"))]
    )
    distinct_keys = all_keys.groupBy(*keys).agg(F.max("_is_stored").alias("_is_stored"))
    return distinct_keys.filter(isnull("_is_stored")).select(*keys)
