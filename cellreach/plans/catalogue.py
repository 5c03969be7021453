"""Registry of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellreach.plans import (
    assignment,
    estimates,
    gaps,
    history,
    hotspots,
    ingest,
    reports,
    shapes,
    state,
    streams,
    survey,
)

MODULES = (
    ingest,
    shapes,
    assignment,
    hotspots,
    survey,
    state,
    reports,
    history,
    gaps,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
