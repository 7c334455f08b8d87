"""Discover the predefined queries by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmood.plans import (
    charts,
    crawl,
    messages,
    reports,
    results,
    reviews,
    steps,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]
QUERY_MODULES = (
    crawl,
    messages,
    training,
    reviews,
    results,
    reports,
    streams,
    charts,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
