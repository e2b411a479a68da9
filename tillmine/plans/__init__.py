"""Ready-to-run queries over a directory of the retailer's Parquet tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write tables
accept an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL used by the tests.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name, discovered from the public functions in this package."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
