"""Tests for identity resolution and graph distances, compared with local reference implementations."""

import re
from collections import Counter

from tallyhouse.analytics import queries
from tallyhouse.analytics.networks import resolve_identities
from tests.support import (
    to_multiset,
    compute_bfs_distances,
    read_exported_table,
    create_df,
)


def test_identity_groups(spark, export):
    components = {}
    for customer in read_exported_table(export, "gold_customers"):
        match_keys = {("id", customer["customer_id"])}
        for column, placeholder in (
            ("customer_name", "unknown"),
            ("email", "unknown@unknown.com"),
        ):
            normalized = re.sub("[ \t]+", " ", customer[column].lower()).strip(" ")
            match_keys |= (
                set() if normalized in ("", placeholder) else {(column, normalized)}
            )
        merged = match_keys.union(*[components.get(key, ()) for key in match_keys])
        components |= dict.fromkeys(merged, merged)

    expected = {}
    for component in components.values():
        ids = [value for key_type, value in component if key_type == "id"]
        expected |= {(customer_id, min(ids), len(ids)): 1 for customer_id in ids}
    assert to_multiset(queries.customer_identity_groups(spark, export)) == expected


def test_placeholders_accent_variants_and_cross_column_values_do_not_match(spark):
    customers = [
        (1, "Unknown", ""),
        (2, " UNKNOWN\t", "unknown@unknown.com"),
        (3, "José", " "),
        (4, "Jose", "Unknown@unknown.com"),
        (5, "a@x.test", "b@x.test"),
        (6, "Rui \t Costa", "a@x.test"),
        (7, "rui costa", "c@x.test"),
    ]
    groups_df = resolve_identities(
        create_df(
            spark, "customer_id long, customer_name string, email string", customers
        )
    )
    assert set(to_multiset(groups_df)) == {(n, n, 1) for n in range(1, 6)} | {
        (6, 6, 2),
        (7, 6, 2),
    }


def test_graph_distances(spark, export):
    edges = [
        (("Customer", fact["customer_id"]), ("Product", fact["product_id"]))
        for fact in read_exported_table(export, "gold_facts")
        if None not in (fact["customer_id"], fact["product_id"])
    ]
    sales_counts = Counter(product for _, product in edges)
    distances = compute_bfs_distances(
        edges,
        min(
            sales_counts,
            key=lambda product: (-sales_counts[product], product),
            default=None,
        ),
    )
    expected = {(*node, distances.get(node)): 1 for edge in edges for node in edge}
    assert to_multiset(queries.entity_graph_distances(spark, export)) == expected
