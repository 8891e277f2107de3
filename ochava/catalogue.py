"""Named query discovery. Each query takes a SparkSession and an extracts directory, ``sf_dir``."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "exploration",
    "quality",
    "cleaning",
    "history",
    "matching",
    "market",
    "streaming",
    "estimates",
    "learning",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"ochava.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
