"""Discovery of named queries across packages. Each query takes a Spark session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "warehouse",
    "quality",
    "operational",
    "streaming",
    "ownership",
    "privacy",
    "alerts",
    "plans",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"tallyhawk.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
