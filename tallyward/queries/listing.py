"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.queries import (
    billing,
    catalogue,
    dashboard,
    finance,
    patients,
    predictions,
    preparation,
    rules,
    star,
    streams,
    workbook,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    preparation,
    rules,
    catalogue,
    workbook,
    dashboard,
    finance,
    patients,
    star,
    billing,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
