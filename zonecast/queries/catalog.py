"""Registry of built-in queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonecast.queries import (
    correlation,
    diagnostics,
    drift,
    export,
    features,
    ingestion,
    monitoring,
    quality,
    retraining,
    serving,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    features,
    training,
    serving,
    drift,
    correlation,
    quality,
    monitoring,
    retraining,
    diagnostics,
    export,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def stated_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
