"""Look up built-in queries and their reference SQL by name."""

import importlib
import inspect
from collections.abc import Callable
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "monitoring",
    "legacy",
    "archive",
    "workbooks",
    "ledger",
    "dashboard",
    "listings",
    "audits",
    "history",
    "streams",
    "estimates",
    "snapshot_steps",
    "ledger_steps",
    "cells",
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
