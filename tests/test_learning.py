"""Tests for the ML models: output invariants across inputs and quality on held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyhouse import schemas
from tallyhouse.analytics.queries_sql import RFM_METRICS
from tallyhouse.learning import queries, tastes
from tallyhouse.learning.segments import segment_customers
from tallyhouse.learning.tastes import recommend
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_exported_table,
    create_df,
    collect_records,
)

TRAIN_BEFORE = date(2021, 4, 1)


def test_every_customer_gets_a_segment(spark, export):
    segments_df = queries.customer_segments(spark, export)
    assert_matches_sql(segments_df.drop("segment"), RFM_METRICS, export)
    assert {row["segment"] for row in collect_records(segments_df)} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    customers = collect_records(
        queries.customer_segments(spark, str(data_root / scale))
    )
    rfm_values = [
        [row["recency_days"], row["order_count"], row["revenue"]] for row in customers
    ]
    features = np.log1p(np.array(rfm_values, float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row["segment"] for row in customers])

    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_customers_with_identical_features_share_a_segment(spark, amounts):
    facts = [
        {
            "customer_id": customer_id,
            "order_date": date(2020, 1, 1),
            "sales_amount": amount,
        }
        for customer_id, amount in enumerate(amounts)
    ]
    segments_df = segment_customers(create_df(spark, schemas.GOLD_FACTS, facts))
    assert len(to_multiset(segments_df.select("revenue", "segment"))) == len(
        set(amounts)
    )


def split_purchases(export_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for fact in read_exported_table(export_dir, "gold_facts"):
        if None not in (fact["customer_id"], fact["product_id"], fact["order_date"]):
            split = train if fact["order_date"] < TRAIN_BEFORE else holdout
            split[fact["customer_id"]].add(fact["product_id"])
    return train, holdout


def collect_recommendations(spark, export_dir: str) -> dict[int, list[dict]]:
    recommendations = defaultdict(list)
    for row in collect_records(
        queries.product_recommendations(spark, export_dir).orderBy("place")
    ):
        recommendations[row["customer_id"]].append(row)
    return recommendations


def test_recommendations_are_complete_ranked_and_exclude_purchased_products(
    spark, export
):
    train, _ = split_purchases(export)
    catalog = set().union(*train.values())
    recommendations = collect_recommendations(spark, export)
    assert set(recommendations) <= set(train)
    for customer, purchased in train.items():
        rows, expected_count = recommendations[customer], min(
            10, len(catalog) - len(purchased)
        )
        products = {row["product_id"] for row in rows}
        scores = [row["score"] for row in rows]
        assert [row["place"] for row in rows] == list(range(1, expected_count + 1))
        assert (
            len(products) == expected_count
            and products <= catalog
            and not products & purchased
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root):
    export_dir = str(data_root / "sf0.1")
    train, holdout = split_purchases(export_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = collect_recommendations(spark, export_dir)

    evaluated_customers = model_hits = baseline_hits = 0
    for customer, purchased in train.items():
        if new_products := {
            product
            for product in holdout[customer] - purchased
            if product in buyer_counts
        }:
            evaluated_customers += 1
            model_hits += any(
                row["product_id"] in new_products for row in recommendations[customer]
            )
            baseline = [
                product
                for product in popular_products[: len(purchased) + 10]
                if product not in purchased
            ]
            baseline_hits += bool(new_products & set(baseline[:10]))
    assert evaluated_customers >= 1000
    assert model_hits > 1.15 * baseline_hits


def test_recommendations_do_not_depend_on_partitioning(
    spark, settings, generated_export
):
    facts_df = read_table(spark, generated_export, "gold_facts")
    sort_columns = ("customer_id", "place")
    expected = collect_records(recommend(facts_df, passes=2).orderBy(*sort_columns))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_records(
            recommend(facts_df.repartition(7), passes=2).orderBy(*sort_columns)
        )
        == expected
    )


def test_model_includes_all_products_in_large_catalog(spark):
    purchases_df = spark.range(25_000).selectExpr(
        "0L AS customer_id", "id AS product_id"
    )
    recommendations_df = recommend(
        purchases_df.union(create_df(spark, purchases_df.schema, [(1, 10**6)])),
        1,
        passes=1,
    )
    assert dict(recommendations_df.select("customer_id", "product_id").collect()) == {
        0: 10**6,
        1: 0,
    }


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    purchases = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 4)]
    recommendations_df = recommend(
        create_df(spark, "customer_id long, product_id long", purchases)
    )
    unpurchased_pairs = {(1, 3), (1, 4), (2, 4), (3, 1), (3, 2), (3, 3)}
    assert (
        set(to_multiset(recommendations_df.select("customer_id", "product_id")))
        == unpurchased_pairs
    )


def test_materialized_purchases_are_clustered_by_customer(spark, monkeypatch, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    materialized_dfs = []
    original_materialize = tastes.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(tastes, "materialize", materialize_spy)
    facts_df = spark.range(600).selectExpr(
        "id % 30 AS customer_id", "id % 41 AS product_id"
    )
    recommend(facts_df, tastes=2, passes=1)
    customer_ids = [row.customer_id for row in materialized_dfs[0].collect()]
    assert len(customer_ids) == 600
    assert (
        sum(
            prev != curr
            for prev, curr in zip(customer_ids, customer_ids[1:], strict=False)
        )
        == 29
    )
