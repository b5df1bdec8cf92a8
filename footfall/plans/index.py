"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    audience,
    content,
    estimates,
    geography,
    intervals,
    learning,
    live,
    loading,
    quality,
    security,
    standard,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    standard,
    intervals,
    loading,
    audience,
    geography,
    content,
    security,
    quality,
    live,
    estimates,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if its module does not define any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
