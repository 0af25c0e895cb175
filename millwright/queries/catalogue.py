"""Look up the built-in jobs and reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.queries import (
    dashboard,
    loading,
    predictions,
    profiling,
    refresh,
    reliability,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in (
            refresh,
            profiling,
            dashboard,
            loading,
            reliability,
            streams,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
