"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storecast.queries import (
    features,
    forecasts,
    holidays,
    jobs,
    loading,
    quality,
    reports,
    series,
    stores,
    updates,
)

_QUERY_MODULES = (
    loading,
    jobs,
    quality,
    reports,
    stores,
    holidays,
    series,
    features,
    forecasts,
    updates,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir)`` functions by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
