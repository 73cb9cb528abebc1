"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.kpi",
    "plans.leads",
    "plans.subscriptions",
    "plans.payments",
    "plans.attribution",
    "plans.upsell",
    "plans.catalog",
    "plans.todos",
    "plans.upkeep",
    "plans.text",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module; all take ``(spark, data_dir)`` first."""
    modules = [import_module(f"funnelworks.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
