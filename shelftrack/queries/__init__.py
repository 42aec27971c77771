"""Predefined jobs that run against a directory of input tables.

Each query takes a SparkSession and the input directory and returns a DataFrame. Queries that
write tables use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def load_reference_sql(name: str) -> str:
    """Load a query's independent DuckDB reference SQL, which reads views named after the tables.

    Each ``{{other}}`` placeholder is expanded recursively to the contents of ``other.sql``.
    """
    template = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_reference_sql(match[1]), template
    )
