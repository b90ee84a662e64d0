"""Predefined queries over a folder of the standard tables, each a function of (spark, data_dir).

The folder contains `<table>.parquet` for the tables in `probeloom.schema.TABLE_SCHEMAS`. Queries
write to the application's scratch folder; call the jobs directly to keep their output. Most
queries have a reference SQL implementation in `sql/`, which the tests compare them against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [module.name for module in module_infos if not module.ispkg]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
