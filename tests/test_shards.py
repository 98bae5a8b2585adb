"""Test that sharded upserts match their join-based equivalents."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, when

from tallyhouse.operators import merge, shards
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import keep_first
from tests.support import to_multiset, get_query_plan, create_df

KEYS = ["key", "line"]
BATCH_SCHEMA = "key int, line int, value int, created int"


@pytest.fixture(params=["roomy", "crowded"])
def upsert(spark, monkeypatch, request):
    """Build a target and a batch, both with duplicate and null keys and skewed to one shard."""
    if request.param == "crowded":
        monkeypatch.setattr(shards, "MOST_SHARD_ROWS", 100)
    choice = random.Random(1).choice

    def generate_rows(keys: range) -> list[tuple]:
        key_pool = [*keys, *[None] * 20]
        return [
            (choice(key_pool), choice([1, 2, None]), choice([5, 6, None]), n)
            for n in range(120)
        ]

    target_df = create_df(
        spark,
        f"{BATCH_SCHEMA}, note string",
        [(*row, "kept") for row in generate_rows(range(30))],
    )
    batch_df = create_df(spark, BATCH_SCHEMA, generate_rows(range(10, 40)))
    shard_col = coalesce(col("key") % 4, lit(0))
    shard_merge = shards.ShardMerge(
        KEYS, shard_col, shards.count_rows_per_shard(batch_df, shard_col)
    )
    return target_df, batch_df, shard_merge, request.param == "crowded"


def test_sharded_replace_matches_join_based_replace(upsert):
    target_df, batch_df, shard_merge, has_oversized_shard = upsert
    merged_df = shard_merge.replace_by_key(target_df, batch_df)
    assert (get_query_plan(merged_df).count("Exchange") > 1) == has_oversized_shard
    assert to_multiset(merged_df) == to_multiset(
        merge.replace_by_key(target_df, batch_df, KEYS)
    )


def test_sharded_replace_with_ids_matches_lookup_then_replace(spark, upsert):
    target_df, batch_df, shard_merge, has_oversized_shard = upsert
    natural_key = ["name", "note"]
    note_col = when(col("created") % 4 > 0, (col("created") % 4).cast("string"))
    batch_df = batch_df.withColumnRenamed("value", "name").withColumn("note", note_col)
    dimension_rows = [
        (5, "1", 51),
        (5, "2", 52),
        (6, "1", 61),
        (6, "2", None),
        (7, "1", 71),
    ]
    null_key_rows = [(5, None, 50), (None, "1", 1), (None, None, 0)]
    ids_df = create_df(
        spark, "name int, note string, value int", dimension_rows + null_key_rows
    )
    merged_df = shard_merge.replace_with_ids(target_df, batch_df, ids_df, natural_key)
    joined_df = lookup(batch_df, ids_df, natural_key).drop(*natural_key)
    assert ("LeftOuter" in get_query_plan(merged_df)) == has_oversized_shard
    assert to_multiset(merged_df) == to_multiset(
        merge.replace_by_key(target_df, joined_df, KEYS)
    )


def test_sharded_upsert_matches_join_based_upsert(upsert):
    target_df, batch_df, shard_merge, has_oversized_shard = upsert
    precedence = [asc_nulls_last("value"), desc("created")]
    merged_df = shard_merge.update_or_insert(
        target_df, batch_df, precedence, keep=["created"]
    )
    deduplicated_df = keep_first(batch_df, KEYS, precedence)
    assert (get_query_plan(merged_df).count("Exchange") > 1) == has_oversized_shard
    assert to_multiset(merged_df) == to_multiset(
        merge.update_or_insert(target_df, deduplicated_df, KEYS, keep=["created"])
    )
