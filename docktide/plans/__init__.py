"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output read it back and return it. They write to the warehouse configured by
``spark.docktide.warehouse``, or by default to a new one under the cluster's shared directory.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: the public functions of this package's modules."""
    module_names = (info.name for info in iter_modules(__path__) if not info.ispkg)
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
