"""Product recommendations from a multinomial mixture model fit by expectation-maximization (EM).

Each cluster (`taste`) is a distribution over products, and each customer is assumed to belong to
one cluster. The E-step computes each customer's cluster probabilities, and the M-step uses them to
aggregate weighted purchase counts per product and cluster. The model is a table with one row per
product, so it covers the full catalogue at any size. Cost is linear in the number of purchases.

Sums use fixed-point integers (millionths), so the result does not depend on partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    asc,
    col,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    pmod,
    posexplode,
    rint,
    row_number,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.storage import Passes, materialize

_WHOLE = 1_000_000
# Smoothing prior: pseudocounts per cluster, distributed in proportion to overall popularity.
_PRIOR = 300.0 * _WHOLE


def recommend(
    facts: DataFrame,
    top_n: int = 10,
    tastes: int = 32,
    passes: int = 8,
    full_weight_products: int = 20,
) -> DataFrame:
    """Recommend the `top_n` most probable unpurchased products from each customer's cluster.

    Returns customer_id, place, product_id and score (the product's probability within the
    cluster). Each customer's total weight is capped at `full_weight_products` products, so that
    a wholesaler who buys everything does not skew a cluster.
    """
    purchases = facts.select("customer_id", "product_id").dropna().distinct()
    # Co-locate each customer's purchases so that every iteration can aggregate before shuffling.
    purchases = purchases.repartition("customer_id").sortWithinPartitions(
        purchases.columns
    )
    purchases = materialize(purchases)
    weight = least(full_weight_products / col("bought"), lit(1.0)) * _WHOLE
    one_hot = expr(
        f"transform(sequence(0, {tastes - 1}), other -> double(other = taste))"
    )
    checkpoints = Passes()

    def run_m_step(
        customers: DataFrame, cluster_probs: Column
    ) -> tuple[DataFrame, Column]:
        weighted_counts = transform(
            cluster_probs, lambda prob: rint(prob * weight).cast("int")
        )
        weights_df = customers.select("customer_id", weighted_counts.alias("amounts"))
        by_product = lookup(purchases, weights_df, ["customer_id"], "inner").groupBy(
            "product_id"
        )
        return _compute_product_weights(
            checkpoints.store(by_product.agg(_elementwise_sum("amounts", tastes))),
            tastes,
        )

    # Initialize each customer's cluster from one of their products. With random assignment, every
    # cluster would start near the overall popularity distribution, especially with many customers.
    initial_cluster = pmod(F.min(xxhash64("product_id")), lit(tastes)).alias("taste")
    customers = purchases.groupBy("customer_id").agg(
        F.count("*").alias("bought"), initial_cluster
    )
    for cluster_probs in [one_hot] + [col("shares")] * (passes - 1):
        customers = _assign_customer_clusters(
            purchases, *run_m_step(customers, cluster_probs), tastes
        )

    customers = materialize(customers.drop("shares"))
    product_probs, _ = run_m_step(customers, one_hot)
    scores = product_probs.select(
        "product_id", posexplode("appeal").alias("taste", "score")
    )
    return _get_top_unpurchased(customers, scores, purchases, top_n)


def _elementwise_sum(array_col: str, tastes: int) -> Column:
    sums = ", ".join(f"coalesce(sum({array_col}[{i}]), 0)" for i in range(tastes))
    return expr(f"array({sums})").alias(array_col)


def _transform_with_shared(
    array_col: str, scalar: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(element, scalar)` over an array without re-evaluating `scalar` per element."""
    return zip_with(array_col, array_repeat(scalar, F.size(array_col)), func)


def _compute_product_weights(
    product_counts: DataFrame, tastes: int
) -> tuple[DataFrame, Column]:
    """Return smoothed product probabilities per cluster and each cluster's total weight."""
    (totals,) = product_counts.agg(_elementwise_sum("amounts", tastes)).first()
    cluster_sizes = expr(f"array({', '.join(f'{total + 1}D' for total in totals)})")
    popularity = aggregate("amounts", lit(1.0), lambda acc, x: acc + x)
    pseudocount = popularity * (_PRIOR / (sum(totals) + tastes))
    smoothed = _transform_with_shared(
        "amounts", pseudocount, lambda count, prior: count + prior
    )
    probs = zip_with(
        smoothed, cluster_sizes, lambda count, size: count / (size + _PRIOR)
    )
    return product_counts.select("product_id", probs.alias("appeal")), cluster_sizes


def _assign_customer_clusters(
    purchases: DataFrame, product_probs: DataFrame, cluster_sizes: Column, tastes: int
) -> DataFrame:
    """Compute each customer's product count, cluster probabilities and most likely cluster."""
    log_probs = transform(
        "appeal", lambda prob: (log(prob) * _WHOLE).cast("int")
    ).alias("logs")
    log_joint = zip_with(
        "logs", cluster_sizes, lambda total, size: total / _WHOLE + log(size)
    )
    odds = _transform_with_shared(
        "fits", array_max("fits"), lambda x, x_max: exp(x - x_max)
    )
    total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return (
        lookup(
            purchases,
            product_probs.select("product_id", log_probs),
            ["product_id"],
            "inner",
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("bought"), _elementwise_sum("logs", tastes))
        .withColumn("fits", log_joint)
        .withColumn("odds", odds)
        .select(
            "customer_id",
            "bought",
            _transform_with_shared(
                "odds", total_odds, lambda x, total: x / total
            ).alias("shares"),
            (array_position("odds", 1.0) - 1).cast("int").alias("taste"),
        )
    )


def _get_top_unpurchased(
    customers: DataFrame, scores: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` highest-scoring unpurchased products for each customer.

    Limiting candidates to the cluster's top `top_n` + `bought` products keeps the result exact,
    because the customer has purchased at most `bought` of them.
    """
    score_window = Window.partitionBy("taste").orderBy(desc("score"), "product_id")
    ranked_df = scores.withColumn("rank", row_number().over(score_window))

    ranks = explode(sequence(lit(1), col("bought") + top_n))
    candidates = lookup(
        customers.withColumn("rank", ranks), ranked_df, ["taste", "rank"], "inner"
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "anti")
    recommendations = top_n_per_group(
        unpurchased, ["customer_id"], [asc("rank")], top_n
    )
    return recommendations.select("customer_id", "place", "product_id", "score")
