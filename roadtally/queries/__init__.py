"""Named queries over an archive folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write tables use a new folder under ``spark.checkpoint.dir``. Queries expressible in SQL are paired with
an independent DuckDB reference query, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtally.queries import (
    estimates,
    ingest,
    kpis,
    lake,
    models,
    quality,
    roads,
    sensors,
    streams,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    lake,
    kpis,
    quality,
    sensors,
    zones,
    roads,
    streams,
    estimates,
    models,
)


def get_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
