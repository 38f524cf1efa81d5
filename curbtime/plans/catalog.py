"""Discovery of the predefined jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbtime.plans import (
    estimates,
    models,
    network,
    quality,
    reports,
    routes,
    streams,
    trends,
    warehouse,
)

_MODULES = (
    reports,
    warehouse,
    quality,
    routes,
    trends,
    network,
    estimates,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take `(spark, folder)`, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    }
