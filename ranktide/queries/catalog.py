"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ranktide.queries import (
    audits,
    boards,
    estimates,
    history,
    messages,
    pages,
    relations,
    reports,
    steps,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    pages,
    history,
    boards,
    reports,
    messages,
    audits,
    trends,
    relations,
    estimates,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
