"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cardsieve.queries import (
    audits,
    detection,
    dimensions,
    files,
    insights,
    loads,
    networks,
    reports,
    scores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reports,
    files,
    loads,
    dimensions,
    detection,
    audits,
    insights,
    networks,
    scores,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the module, keyed by name."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }
