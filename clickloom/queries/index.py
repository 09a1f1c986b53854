"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries import (
    audience,
    estimates,
    learning,
    loading,
    runs,
    sessions,
    shopping,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    upkeep,
    sessions,
    audience,
    runs,
    shopping,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def describe_queries() -> str:
    """Format one line per query with its name and docstring summary."""
    queries = all_queries()
    width = max(map(len, queries))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
