"""Catalog of the predefined queries and their reference SQL.

Each package defines its queries in ``queries.py`` and their SQL in ``sql/<name>.sql``. The SQL
targets DuckDB and favors clarity over performance, giving tests an independent reference
implementation to compare the Spark results against.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "metrics",
    "history",
    "analytics",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a SparkSession and a book directory."""
    modules = [import_module(f"bordereau.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_queries() -> dict[str, str]:
    """Return a SQL statement over a book's tables for each query with an exact SQL equivalent.

    A file declares its dependencies in a line such as ``-- uses: first, second as rows``.
    They are prepended as common table expressions, using the alias after ``as`` if given.
    """
    files = Path(__file__).parent.glob("*/sql/*.sql")
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def resolve_ctes(reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" as ")
        ctes = {}
        for line in re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE):
            for dependency in line.split(", "):
                ctes |= resolve_ctes(dependency)
        return ctes | {alias or name: sql_by_name[name]}

    def build_statement(name: str) -> str:
        cte_clauses = (
            f"{alias} AS (\n{sql})" for alias, sql in resolve_ctes(name).items()
        )
        return f"WITH {', '.join(cte_clauses)}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in sql_by_name
    }
