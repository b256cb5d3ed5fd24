"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is never modified. Queries that write data use a temporary warehouse under
``spark.checkpoint.dir``, which exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from growthflow.plans import (
    contributors,
    dashboard,
    estimates,
    feed,
    growth,
    ingestion,
    live,
    models,
    upkeep,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    ingestion,
    growth,
    contributors,
    dashboard,
    live,
    windows,
    upkeep,
    estimates,
    models,
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
