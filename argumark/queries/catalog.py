"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from argumark.queries import (
    corpus,
    encoding,
    evaluation,
    preparation,
    reports,
    stored_results,
    streams,
    submissions,
    training,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    stored_results,
    preparation,
    encoding,
    uploads,
    submissions,
    reports,
    evaluation,
    training,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
