"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "ingest",
    "stages",
    "live",
    "storage",
    "dashboard",
    "services",
    "monitoring",
    "quality",
    "signals",
    "statistics",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every subject's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{subject}.queries") for subject in SUBJECTS
    ]
    return {
        name: query for module in modules for name, query in queries_in(module).items()
    }


def queries_in(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
