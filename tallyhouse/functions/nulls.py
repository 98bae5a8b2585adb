"""Null-aware predicates over multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, isnull


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def any_null(*columns: str) -> Column:
    """Return true if at least one of the columns is null."""
    return any_of(isnull(column) for column in columns)


def differs(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~equal_null(left, right)
