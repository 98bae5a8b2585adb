"""Single-shuffle upserts into a sharded table.

A row's shard is derived from its key, so repartitioning by shard for the write also co-locates all
versions of a key, and one sort within the partition resolves them. Adjacent rows stay together,
which helps both the shuffle data and the output files compress well.

Shards too large for one task, for example because of key skew, fall back to a join-based merge.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_set, explode, first, lead, lit, when

from tallyhouse.operators import merge
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import keep_first
from tallyhouse.session import repartition_by_row_count

MOST_SHARD_ROWS = 1_500_000


def count_rows_per_shard(rows: DataFrame, shard: Column) -> dict[int, int]:
    """Return the row count of each non-empty shard."""
    return dict(rows.groupBy(shard.alias("_shard")).count().collect())


@dataclass(frozen=True)
class ShardMerge:
    """Shard-aware versions of the upserts in `merge`, with results partitioned by shard.

    `batch_sizes` holds the batch's row counts, as returned by `count_rows_per_shard`.
    """

    keys: Sequence[str]
    shard: Column
    batch_sizes: Mapping[int, int]

    def update_or_insert(
        self,
        stored: DataFrame,
        versions: DataFrame,
        precedence: Sequence[Column],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert each key's first version by `precedence`, preserving stored `keep` columns."""

        def merge_by_sort(rows: DataFrame) -> DataFrame:
            key_window = self._batch_first(*precedence)
            is_stored = col("_is_stored")
            is_unmatched = first(is_stored).over(key_window)

            def resolve(name: str) -> Column:
                keep_existing = is_stored if name in keep else is_unmatched
                return when(keep_existing, col(name)).otherwise(
                    first(name).over(key_window)
                )

            updates = {
                name: resolve(name)
                for name in versions.columns
                if name not in self.keys
            }
            # The last row of a key comes from the batch only if the key is new.
            is_last = lead(is_stored).over(key_window.rowsBetween(1, 1)).isNull()
            return rows.withColumns(updates | {"_stays": is_stored | is_last})

        def merge_by_join(stored: DataFrame, versions: DataFrame) -> DataFrame:
            batch = keep_first(versions, self.keys, precedence)
            return merge.update_or_insert(stored, batch, self.keys, keep)

        return self._merged(stored, versions, merge_by_sort, merge_by_join)

    def replace_by_key(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Delete stored rows whose key is in the batch, then insert it, including duplicates."""

        def merge_by_join(stored: DataFrame, batch: DataFrame) -> DataFrame:
            return merge.replace_by_key(stored, batch, self.keys)

        return self._merged(stored, batch, self._leading_side_stays, merge_by_join)

    def replace_with_ids(
        self,
        stored: DataFrame,
        batch: DataFrame,
        ids: DataFrame,
        natural_key: Sequence[str],
    ) -> DataFrame:
        """Like `replace_by_key`, but first resolve `natural_key` to its surrogate key in `ids`.

        `ids` has at most one row per natural key; a null or unknown key gives a null id. Joining
        a large dimension would shuffle the batch again and lose its row locality. Instead, each
        dimension member is replicated to the shards that reference it, which adds at most one row
        per batch row.
        """
        (id_column,) = ids.drop(*natural_key).columns
        aliases = {name: f"_member_{name}" for name in natural_key}
        member_key = list(aliases.values())
        batch, ids = batch.withColumnsRenamed(aliases), ids.withColumnsRenamed(aliases)
        member_shards = batch.groupBy(*member_key).agg(
            collect_set(self.shard).alias("_shard")
        )
        members = member_shards.join(ids, member_key).withColumn(
            "_shard", explode("_shard")
        )

        def merge_by_sort(rows: DataFrame) -> DataFrame:
            is_stored = col("_is_stored")
            member_window = Window.partitionBy(*member_key, "_shard")
            member_first = member_window.orderBy(is_stored.asc_nulls_first())
            dim_id = first(id_column).over(
                member_first.rowsBetween(Window.unboundedPreceding, 0)
            )
            rows = rows.withColumn(
                id_column, when(is_stored, col(id_column)).otherwise(dim_id)
            )
            return self._leading_side_stays(
                rows.filter(is_stored.isNotNull()).drop(*member_key)
            )

        def merge_by_join(stored: DataFrame, batch: DataFrame) -> DataFrame:
            batch_with_ids = lookup(batch, ids, member_key).drop(*member_key)
            return merge.replace_by_key(stored, batch_with_ids, self.keys)

        return self._merged(stored, batch, merge_by_sort, merge_by_join, members)

    def _leading_side_stays(self, rows: DataFrame) -> DataFrame:
        first_is_stored = first("_is_stored").over(self._batch_first())
        return rows.withColumn("_stays", col("_is_stored") == first_is_stored)

    def _batch_first(self, *precedence: Column) -> WindowSpec:
        key_window = Window.partitionBy(*self.keys, "_shard").orderBy(
            "_is_stored", *precedence
        )
        return key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _merged(
        self,
        stored: DataFrame,
        batch: DataFrame,
        merge_by_sort: Callable[[DataFrame], DataFrame],
        merge_by_join: Callable[[DataFrame, DataFrame], DataFrame],
        members: DataFrame | None = None,
    ) -> DataFrame:
        """Merge oversized shards with `merge_by_join` and all others with `merge_by_sort`.

        `members` must have a `_shard` column, and reach `merge_by_sort` with a null `_is_stored`.
        """
        sizes = Counter(self.batch_sizes) + Counter(
            count_rows_per_shard(stored, self.shard)
        )
        oversized = [
            shard_id for shard_id, size in sizes.items() if size > MOST_SHARD_ROWS
        ]
        is_oversized = self.shard.isin(oversized) if oversized else lit(False)
        combined = union_by_name(
            rows.filter(~is_oversized).withColumns(
                {"_shard": self.shard, "_is_stored": lit(flag)}
            )
            for rows, flag in ((stored, True), (batch, False))
        )
        if members is not None:
            combined = union_by_name(
                [combined, members.filter(~col("_shard").isin(oversized))]
            )
        partitioned = repartition_by_row_count(
            combined, sizes.total() - sum(sizes[s] for s in oversized), "_shard"
        )
        results = [
            merge_by_sort(partitioned).filter("_stays").drop("_stays", "_is_stored")
        ]
        if oversized:
            joined = merge_by_join(
                stored.filter(is_oversized), batch.filter(is_oversized)
            )
            results.append(
                joined.withColumn("_shard", self.shard).hint("rebalance", "_shard")
            )
        return union_by_name(results).drop("_shard")
