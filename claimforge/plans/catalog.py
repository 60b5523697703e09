"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimforge.plans import (
    anomalies,
    appeals,
    claims,
    clinical,
    exports,
    financial,
    ingest,
    quality,
    revenue,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        ingest,
        claims,
        financial,
        clinical,
        revenue,
        quality,
        anomalies,
        appeals,
        exports,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
