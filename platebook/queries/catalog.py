"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platebook import queries
from platebook.queries import snapshot

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the package's public ``(spark, data_dir)`` query functions, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and not name.startswith("_")
                and function.__module__ != snapshot.__name__
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
