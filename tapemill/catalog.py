"""Discover queries by name and load their reference SQL."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "flow", "market", "book", "models", "surveillance")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the query functions from each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"tapemill.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB SQL from ``<query name>.sql`` next to the query's module, or return None if there is none.

    Reference SQL is written for clarity rather than scale. Tests use it to validate query results.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
