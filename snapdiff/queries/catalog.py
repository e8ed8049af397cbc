"""Discovery of the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapdiff.queries import (
    breakdowns,
    checks,
    comparisons,
    deliveries,
    estimates,
    formulations,
    history,
    inspections,
    items,
    maintenance,
    matching,
    records,
    remaps,
    scenarios,
    streams,
)

QUERY_MODULES = (
    comparisons,
    scenarios,
    checks,
    breakdowns,
    records,
    items,
    maintenance,
    deliveries,
    history,
    remaps,
    estimates,
    matching,
    streams,
    formulations,
    inspections,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
