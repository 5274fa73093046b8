"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("firmbook.plans", "firmbook.streaming")


def discover_queries(packages: Sequence[str] = QUERY_PACKAGES) -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules in ``packages``, keyed by name."""
    module_names = [
        info.name
        for package in packages
        for info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        )
        if info.name.endswith(".queries")
    ]
    return {
        name: obj
        for module_name in module_names
        for name, obj in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(obj)
        and obj.__module__ == module_name
        and not name.startswith("_")
    }
