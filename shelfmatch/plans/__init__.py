"""Predefined queries over a directory of Parquet tables, grouped by topic.

Each topic's ``queries`` module defines one function per query, taking a Spark session and the data
directory. Its ``sql`` module provides independent reference SQL that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query functions from all topics, keyed by name."""
    topics = [module.name for module in pkgutil.iter_modules(__path__) if module.ispkg]
    modules = [
        importlib.import_module(f"{__name__}.{topic}.queries") for topic in topics
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
