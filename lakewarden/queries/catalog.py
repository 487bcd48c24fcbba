"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakewarden.queries import (
    dashboard,
    detection,
    health,
    hunting,
    ingestion,
    investigation,
    learning,
    live,
    marts,
    upkeep,
)

_QUERY_MODULES = (
    ingestion,
    detection,
    marts,
    dashboard,
    upkeep,
    health,
    hunting,
    investigation,
    live,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function that takes `(spark, data_dir)`, keyed by name and ordered by module."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
