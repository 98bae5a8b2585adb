"""Graph analytics: customer identity resolution and shortest-path distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.measures import line_count
from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.text import UNKNOWN_EMAIL, UNKNOWN_NAME, normalize_text
from tallyhouse.operators.graphs import (
    connected_components,
    compute_bipartite_distances,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.semantic.entities import CUSTOMER, PRODUCT
from tallyhouse.sources.storage import materialize


def _normalize_match_key(column: str, placeholder: str) -> Column:
    """Build a (kind, text) key, normalizing case and whitespace and blanking the placeholder."""
    text = when(
        normalize_text(column) != placeholder.lower(), normalize_text(column)
    ).otherwise("")
    return struct(lit(column).alias("kind"), text.alias("text"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customers transitively by matching name or email, using the smallest id as group_id.

    Customers sharing a match key are linked only to the smallest id among them, not pairwise.
    """
    key_array = array(
        _normalize_match_key("customer_name", UNKNOWN_NAME),
        _normalize_match_key("email", UNKNOWN_EMAIL),
    )
    match_keys = customers.select("customer_id", inline(key_array)).filter(
        col("text") != ""
    )
    shared_keys = (
        match_keys.groupBy("kind", "text")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(match_keys, shared_keys, ["kind", "text"], "inner").select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    groups = customers.select("customer_id").join(components, "customer_id", "left")
    groups = groups.withColumn("group_id", coalesce("group_id", "customer_id"))
    return lookup(groups, group_sizes, ["group_id"]).fillna({"group_size": 1})


def compute_distances_from_best_seller(facts: DataFrame) -> DataFrame:
    """Compute shortest-path distances from the best seller in the customer-product graph.

    The best seller is the product with the most order lines. Its buyers are 1 hop away, their
    other products 2, and so on. `hops` is null for unreachable nodes.
    """
    keys = [CUSTOMER.key, PRODUCT.key]
    edges = materialize(facts.filter(~any_null(*keys)).groupBy(*keys).agg(line_count()))
    line_counts = edges.groupBy(PRODUCT.key).agg(F.sum("line_count").alias("lines"))
    best_seller = (
        line_counts.orderBy(desc("lines"), PRODUCT.key).limit(1).select(PRODUCT.key)
    )

    distances = compute_bipartite_distances(edges.select(*keys), best_seller)
    nodes = edges.unpivot([], keys, "side", "node").distinct()
    entity = when(col("side") == CUSTOMER.key, CUSTOMER.name).otherwise(PRODUCT.name)
    return nodes.join(distances, ["side", "node"], "left").select(
        entity.alias("entity"), col("node").alias("entity_id"), "hops"
    )
