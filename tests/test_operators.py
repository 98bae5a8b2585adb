"""Test the generic operators against brute-force results on random and adversarial input."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit

from tallyhouse.operators.compare import compare_snapshots
from tallyhouse.operators.cooccurrence import frequent_itemsets, find_frequent_pairs
from tallyhouse.operators.graphs import (
    connected_components,
    compute_bipartite_distances,
)
from tallyhouse.operators.keys import assign_surrogate_keys
from tallyhouse.operators.ranking import with_quantile_scores, with_running_totals
from tests.support import (
    to_multiset,
    compute_bfs_distances,
    get_query_plan,
    create_df,
    collect_records,
)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("string(nullif(id, 7)) AS key")
    single_partition, multi_partition = (
        to_multiset(assign_surrogate_keys(df.repartition(n), ["key"], "id", 2**40))
        for n in (1, 13)
    )
    ids = {surrogate_key for _, surrogate_key in single_partition}
    assert single_partition == multi_partition and len(ids) == 20_000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 100_000


def test_running_totals_span_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(1).choices(range(-50, 50), k=500)
    df = create_df(
        spark, "position int, value int", list(enumerate(values))
    ).repartition(5)
    totals_df = with_running_totals(df, [asc("position")], ["value"])
    expected = zip(
        range(500), values, accumulate(values), [sum(values)] * 500, strict=True
    )
    assert to_multiset(totals_df) == Counter(expected)


@pytest.mark.parametrize("size", [1, 4, 5, 203])
def test_quantile_scores_count_strictly_worse_rows(spark, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(size).choices([0] * 20 + list(range(40)), k=size)
    df = create_df(spark, "value int", [(value,) for value in values])
    scored_df = with_quantile_scores(
        df, {"high": col("value"), "low": -col("value")}, 5
    )

    def compute_score(is_worse) -> int:
        return 1 + 5 * sum(map(is_worse, values)) // size

    assert to_multiset(scored_df) == Counter(
        (v, compute_score(v.__gt__), compute_score(v.__lt__)) for v in values
    )


def test_snapshots_are_compared_as_multisets(spark):
    schema = "key int, stamp int"
    first_df = create_df(spark, schema, [(1, 0), (1, 0), (2, 0), (None, 0), (3, 0)])
    second_df = create_df(spark, schema, [(1, 0), (2, 1), (None, 0), (4, 0)])
    assert collect_records(
        compare_snapshots(first_df, second_df, ignore=["stamp"])
    ) == [
        {
            "rows_first": 5,
            "rows_second": 4,
            "rows_lost": 2,
            "rows_gained": 1,
            "rows_restamped": 1,
        }
    ]


@pytest.mark.parametrize("together", [None, "key", "absent"])
def test_snapshots_are_compared_in_one_shuffle(spark, together):
    schema = "key int, line int, stamp int"
    first_df = create_df(
        spark, schema, [(1, 1, 0), (1, 2, 0), (None, 1, 0), (None, 2, 0)]
    )
    second_df = create_df(
        spark, schema, [(1, 1, 1), (1, 3, 0), (None, 1, 1), (None, 2, 0)]
    )
    diff_df = compare_snapshots(first_df, second_df, ["stamp"], together)
    assert get_query_plan(diff_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(diff_df) == {(4, 4, 1, 1, 2): 1}


@pytest.mark.parametrize("seed", range(3))
def test_frequent_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    sizes = [300, 300, 280, 40] + rng.choices(range(1, 9), k=150)
    baskets = [
        sorted(rng.sample(range(600 if size > 9 else 60), size)) for size in sizes
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = {(*pair, count): 1 for pair, count in counts.items() if count > 1}
    assert (
        to_multiset(
            find_frequent_pairs(create_df(spark, "basket int, item long", basket_items))
        )
        == expected
    )


def test_frequent_pairs_avoid_self_join_of_oversized_basket(spark):
    """Enumerating every pair in this basket would produce 125 billion rows."""
    large_basket_df = spark.range(500_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = create_df(
        spark, "basket int, item long", [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)]
    )
    assert to_multiset(
        find_frequent_pairs(large_basket_df.union(small_baskets_df))
    ) == {(5, 6, 3): 1}


@pytest.mark.parametrize("needed", [2, 7])
def test_frequent_itemsets_match_brute_force(spark, needed):
    rng = random.Random(needed)
    baskets = [sorted(rng.sample(range(-3, 9), rng.randrange(1, 9))) for _ in range(60)]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(
        itemset
        for items in baskets
        for n in range(2, 9)
        for itemset in combinations(items, n)
    )
    itemsets_df = frequent_itemsets(
        create_df(spark, "basket int, item long", basket_items), needed
    )
    assert to_multiset(itemsets_df) == {
        (items, count): 1 for items, count in counts.items() if count >= needed
    }


def test_frequent_itemsets_handle_basket_with_all_frequent_items(spark):
    large_basket_df = spark.range(20_000).selectExpr("-1 AS basket", "id AS item")
    small_baskets_df = spark.range(80_000).selectExpr(
        "id div 4 AS basket", "id % 20000 AS item"
    )
    itemsets_df = frequent_itemsets(large_basket_df.union(small_baskets_df), 5).select(
        F.size("items"), "baskets"
    )
    assert to_multiset(itemsets_df) == {(2, 5): 30_000, (3, 5): 20_000, (4, 5): 5000}


@pytest.mark.parametrize("shape", ["ordered chain", "shuffled chain", "hub", "sparse"])
def test_connected_components(spark, shape):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(-500, 500), 1000)
    edges = {
        "ordered chain": [(node, node + 1) for node in range(1000)],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False)),
        "hub": [(999, node) for node in range(1000)] * 2,
        "sparse": [(rng.randrange(1000), rng.randrange(1000)) for _ in range(550)],
    }[shape]
    root_by_node = {}
    for root in sorted({node for edge in edges for node in edge}):
        if root not in root_by_node:
            root_by_node |= dict.fromkeys(compute_bfs_distances(edges, root), root)
    expected = {(node, root): 1 for node, root in root_by_node.items() if node != root}
    assert (
        to_multiset(connected_components(create_df(spark, "a long, b long", edges)))
        == expected
    )


def test_bipartite_distances_have_no_depth_limit(spark):
    edges = [(n, n) for n in range(15)] + [(n, n + 1) for n in range(14)] + [(99, 99)]
    distances_df = compute_bipartite_distances(
        create_df(spark, "buyer int, good int", edges),
        create_df(spark, "good int", [(0,)]),
    )
    expected = [("good", n, 2 * n) for n in range(15)]
    expected += [("buyer", n, 2 * n + 1) for n in range(15)]
    assert to_multiset(distances_df) == Counter(expected)
