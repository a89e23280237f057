"""Discovery and lookup of batch queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "cleaning",
    "reporting",
    "plans",
    "quality",
    "revisions",
    "analytics",
    "network",
    "models",
)


def batch_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return each ``queries`` module's public functions by name. All take ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(f"grantbook.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
