"""Discovery of the datasets that can be computed from a directory of raw exports."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Dataset = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "star",
    "marts",
    "metrics",
    "quality",
    "analysis",
    "incremental",
    "streaming",
    "learning",
)


def discover_datasets(*packages: str) -> dict[str, Dataset]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    All packages are searched if none are given.
    """
    modules = (
        import_module(f"tallyhouse.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
