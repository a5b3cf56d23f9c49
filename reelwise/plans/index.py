"""Registry of the predefined batch and streaming queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from reelwise.plans import (
    deliveries,
    feeds,
    ratings,
    recommendations,
    requests,
    scoring,
    search,
    statistics,
    training,
    words,
)


def queries() -> dict[str, Callable]:
    """Return the batch queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""
    return _public_functions(
        deliveries,
        ratings,
        statistics,
        training,
        scoring,
        recommendations,
        requests,
        search,
        words,
    )


def streams() -> dict[str, Callable]:
    """Return the streaming queries by name.

    Each takes `(store, inbox, data_dir, interval)` and returns a started StreamingQuery.
    """
    return _public_functions(feeds)


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
