"""Lookup of the built-in queries and their SQL definitions by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    subpackages = [
        module.name
        for module in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql`, recursively expanding each `{{other}}` reference into a subquery."""
    template = sql_files()[name].read_text()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
