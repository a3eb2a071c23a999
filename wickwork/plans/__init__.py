"""Named queries, organized into one package per domain.

A query takes a SparkSession and the input data directory and returns a DataFrame. Any output it writes
goes to scratch storage that lasts for the lifetime of the application; use `wickwork.jobs` and `wickwork.streaming`
for persistent output. The `.sql` file of the same name defines a query's expected result in plain DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public query functions of all subpackages, keyed by name."""
    package_names = [
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
