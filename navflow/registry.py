"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "audits",
    "analytics",
    "graph",
    "streaming",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"navflow.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
