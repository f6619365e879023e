"""Discovery of named queries and their reference SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "raw",
    "silver",
    "gold",
    "serving",
    "plans",
    "streaming",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries of all packages by name. Each takes a SparkSession and a data directory."""
    return get_module_queries(
        *(import_module(f"catalake.{package}.queries") for package in _PACKAGES)
    )


def get_module_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load the DuckDB statement from each ``<name>.sql`` file, inlining ``${other}`` references as subqueries.

    The statements are simple single-node reference implementations. No job runs them; the tests
    compare the Spark results against them.
    """
    folders = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: Template(path.read_text("utf-8"))
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        dependencies = templates.keys() & templates[name].get_identifiers()
        return templates[name].safe_substitute(
            {dep: f"(\n{render_sql(dep)})" for dep in dependencies}
        )

    return {name: render_sql(name) for name in templates}
