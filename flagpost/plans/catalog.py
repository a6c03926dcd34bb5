"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagpost.plans import (
    estimates,
    harvest,
    live,
    maintenance,
    messages,
    models,
    moderation,
    reports,
    text,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (
            moderation,
            messages,
            harvest,
            text,
            maintenance,
            live,
            reports,
            estimates,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
