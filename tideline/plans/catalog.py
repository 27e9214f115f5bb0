"""Catalog of queries by name, with the reference SQL that reproduces their results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tideline import plans

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    packages = [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the reference DuckDB SQL for each deterministic query, keyed by query name.

    Each `<query>.sql` file is stored next to the query's code, runs against views of the tables
    and is written for readability rather than performance.
    """
    paths = sorted(_PLANS_DIR.glob("*/[!_]*.sql"))
    return {path.stem: expand_sql(path.read_text("utf-8")) for path in paths}


def expand_sql(statement: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the shared subquery in `_<name>.sql`."""

    def load_subquery(match: re.Match) -> str:
        (path,) = _PLANS_DIR.glob(f"*/_{match[1]}.sql")
        return f"(\n{expand_sql(path.read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)
