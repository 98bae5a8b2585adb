"""Registry of built-in queries. Each takes a SparkSession and a warehouse root or export folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analytics import queries as analytics
from tallyhouse.assistant import queries as assistant
from tallyhouse.learning import queries as learning
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.semantic import queries as semantic
from tallyhouse.streaming import queries as streaming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (analytics, semantic, quality, learning, assistant, plans, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
