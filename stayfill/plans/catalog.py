"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayfill.plans import (
    alerts,
    availability,
    captures,
    history,
    inventory,
    models,
    offers,
    orders,
    requests,
    stays,
    streams,
)

_MODULES = (
    orders,
    inventory,
    availability,
    alerts,
    stays,
    history,
    requests,
    captures,
    offers,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
