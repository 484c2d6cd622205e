"""Built-in queries. Each takes a Spark session and the directory of the archive tables.

A query that runs a job gives it a new root in the shared directory and returns the job's output.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "tables"]
    }
