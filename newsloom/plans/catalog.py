"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every group's `queries.py`, keyed by name."""
    groups = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    modules = [import_module(f"{__package__}.{group}.queries") for group in groups]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
    }


def has_sql(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return name in _load_sql_statements()


def sql_for(name: str) -> str:
    """Return the SQL for `name`, with its dependencies included as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name]
    )
    dependencies = [
        dep
        for table in referenced_tables
        if has_sql(table)
        for dep in _resolve_dependencies(table)
    ]
    return [*dict.fromkeys(dependencies), name]
