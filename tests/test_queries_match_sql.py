"""Compare each exact query with its reference SQL on generated, edge-case and empty tables."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql


def _iter_queries_with_sql():
    for package in ("plans", "quality", "semantic", "analytics", "streaming"):
        query_module = import_module(f"tallyhouse.{package}.queries")
        sql_module = import_module(f"tallyhouse.{package}.queries_sql")
        for name, query in vars(query_module).items():
            is_query = getattr(query, "__module__", None) == query_module.__name__
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_query_matches_sql(spark, export, query, sql):
    assert_matches_sql(query(spark, export), sql, export)
