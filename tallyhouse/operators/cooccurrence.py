"""Exact co-occurrence counts for item pairs and larger itemsets across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup, union_by_name, semi_join
from tallyhouse.sources.storage import Passes, materialize

# Baskets with more items than this are split into blocks to spread the self-join across tasks.
_ITEMS_PER_BLOCK = 256


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs item_a < item_b that share at least two baskets, counted in `baskets`.

    The input must contain distinct (basket, item) rows.

    A full self-join would be quadratic in the size of the largest basket, so candidates are
    generated by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): each item is excluded
    from its largest basket. A pair that shares two baskets still co-occurs in the smaller one, so
    no pair is lost. A single oversized basket generates no candidates, and a second one generates
    only the pairs in their intersection, which belong in the result.

    The filter omits at most one shared basket per pair: the smaller of the two items' largest
    baskets. One lookup per candidate corrects the count.
    """
    return _find_pairs_with_min_support(_with_basket_sizes(basket_items), 2)


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Add each basket's item count as `size` and drop single-item baskets."""
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return materialize(lookup(basket_items, sizes, ["basket"], "inner"))


def _find_pairs_with_min_support(sized_df: DataFrame, min_support: int) -> DataFrame:
    rank = struct("size", "basket")
    largest = materialize(sized_df.groupBy("item").agg(F.max(rank).alias("largest")))

    pairs = _count_pairs(
        lookup(sized_df, largest, ["item"]).filter(rank < col("largest"))
    )
    pairs = pairs.filter(col("baskets") >= min_support - 1)
    for side in ("a", "b"):
        pairs = lookup(
            pairs, largest.toDF(f"item_{side}", f"largest_{side}"), [f"item_{side}"]
        )

    other_item = when(col("largest_a") < col("largest_b"), col("item_b"))
    lookup_keys = {
        "basket": least("largest_a", "largest_b")["basket"],
        "item": other_item.otherwise(col("item_a")),
    }
    excluded = largest.select("largest.basket").distinct()
    membership = lookup(sized_df, excluded, ["basket"], "semi").select(
        "basket", "item", "size"
    )
    support = col("baskets") + isnotnull("size").cast("long")
    return (
        lookup(pairs.withColumns(lookup_keys), membership, ["basket", "item"])
        .select("item_a", "item_b", support.alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def _count_pairs(sized_df: DataFrame) -> DataFrame:
    """Count item co-occurrences. Each task partially aggregates the pairs it generates."""
    num_blocks = ceil(col("size") / _ITEMS_PER_BLOCK)
    item_block = pmod(xxhash64("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    left = sized_df.select(
        "basket", item_block.alias("block"), col("item").alias("item_a")
    )
    right = sized_df.select(
        "basket", all_blocks.alias("block"), col("item").alias("item_b")
    )
    pairs = left.join(right, ["basket", "block"]).filter(col("item_a") < col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the itemsets of two or more items that occur in at least `min_support` baskets.

    The input must contain distinct (basket, item) rows. Each result row has the sorted `items` and
    their support count, `baskets`.

    Frequent pairs are extended by one item per iteration until no frequent itemsets remain. An
    itemset is extended only by items that also extend its prefix (`stem`), the itemset without its
    last item. Spark's FP-growth is not used because it overflows the stack on baskets of a few
    thousand items.

    Only items from frequent pairs are collected into arrays, which limits each array to
    (input rows / `min_support`) elements.
    """
    if min_support < 2:
        raise ValueError("a frequent set needs at least two baskets")
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    sized_df = _with_basket_sizes(
        lookup(basket_items, frequent_items, ["item"], "semi")
    )
    pairs = _find_pairs_with_min_support(sized_df, min_support).toDF(
        "stem", "item", "baskets"
    )
    itemsets = materialize(pairs.withColumn("stem", array("stem")))

    items = array_append("stem", col("item"))
    paired_items = itemsets.select(explode(items).alias("item"))
    projected_baskets = (
        semi_join(sized_df.filter(col("size") > 2), paired_items, ["item"])
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 2)
        .withColumn("item", explode("rest"))
        .select(array("item").alias("stem"), "rest", lit(1).alias("baskets"))
    )
    results, checkpoints = [itemsets], Passes()
    while not itemsets.isEmpty():
        projected_baskets = checkpoints.store(
            _extend_prefixes(projected_baskets, itemsets)
        )
        itemsets = materialize(
            projected_baskets.withColumn("item", explode("rest"))
            .groupBy("stem", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        results.append(itemsets)
    checkpoints.discard()
    return union_by_name(results).select(items.alias("items"), "baskets")


def _extend_prefixes(projected_baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Project the baskets onto each frequent itemset, which becomes the new prefix.

    Each projected row counts the `baskets` that share a prefix (`stem`) and suffix (`rest`).
    """
    extensions = itemsets.groupBy("stem").agg(collect_list("item").alias("extensions"))
    return (
        lookup(projected_baskets, extensions, ["stem"], "inner")
        .withColumn("rest", array_intersect("rest", "extensions"))
        .select("stem", "rest", "baskets", posexplode("rest").alias("position", "item"))
        .groupBy(
            array_append("stem", col("item")).alias("stem"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
        .filter(size("rest") > 0)
    )
