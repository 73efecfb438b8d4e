"""Predefined queries over a folder of input tables, each a function of `(spark, folder)`.

The folder is never modified. A query that runs a job creates a workspace in the session's
checkpoint directory, seeds it from the input tables, and returns the job's output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundspark.queries import (
    analysis,
    checks,
    feeds,
    loads,
    models,
    refresh,
    reports,
    store,
    streams,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            refresh,
            store,
            reports,
            loads,
            checks,
            streams,
            analysis,
            models,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
