"""Registry of named queries across all packages, used by the CLI."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

# Packages with read-only queries. Queries in `jobs` and `streaming` exercise workloads that have their own commands.
READ_ONLY_PACKAGES = ("plans", "analytics", "quality", "identity", "network", "models")
PACKAGES = ("jobs", *READ_ONLY_PACKAGES, "streaming")


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return each package's public `queries` functions by name. All take a session and a records directory."""
    modules = [import_module(f"kintrace.{package}.queries") for package in packages]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
