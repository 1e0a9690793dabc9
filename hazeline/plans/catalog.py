"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.plans import (
    audits,
    bulletins,
    dashboard,
    directory,
    feed,
    gold,
    health,
    learning,
    places,
    silver,
    streams,
)

_QUERY_MODULES = (
    feed,
    silver,
    gold,
    streams,
    dashboard,
    places,
    health,
    audits,
    bulletins,
    directory,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
