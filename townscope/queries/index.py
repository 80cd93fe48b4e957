"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from townscope.queries import (
    features,
    ingest,
    lookups,
    maintenance,
    models,
    reports,
    streams,
    warehouse,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            lookups,
            maintenance,
            warehouse,
            reports,
            features,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
