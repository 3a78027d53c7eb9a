"""Registry of the queries and jobs that run on a directory of tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "models")


def commands(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions requiring only ``(spark, data_dir)``, by default in all packages."""
    registry = {}
    for name in packages or PACKAGES:
        package = importlib.import_module(f"lanewise.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                key: member
                for key, member in members
                if _is_command(member, module.name)
            }
    return registry


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the commands that only analyse the six base tables, so also run on stored tables."""
    return commands("plans", "models") | {
        "findings_report": commands("jobs")["findings_report"]
    }


def _is_command(function: Callable, module_name: str) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    is_public = function.__module__ == module_name and not function.__name__.startswith(
        "_"
    )
    return is_public and required == ["spark", "data_dir"]
