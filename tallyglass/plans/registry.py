"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans import (
    alerts,
    detectors,
    experiments,
    loading,
    metrics,
    reports,
    streams,
    validation,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            reports,
            metrics,
            loading,
            detectors,
            alerts,
            experiments,
            validation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
