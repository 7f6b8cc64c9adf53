"""Registry of predefined queries."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from credlens.queries import (
    case_study,
    countries,
    deliveries,
    derived_tables,
    estimates,
    loading,
    passwords,
    predictions,
    reports,
    service_graph,
    usage,
    victims,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    deliveries,
    loading,
    derived_tables,
    usage,
    passwords,
    countries,
    case_study,
    reports,
    victims,
    service_graph,
    estimates,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
