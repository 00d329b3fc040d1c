"""Registry of query entry points for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from latelane.queries import (
    cleaning,
    diagnostics,
    estimates,
    places,
    reports,
    storage,
    streams,
    weather,
)

TOPICS = (reports, diagnostics, cleaning, places, weather, storage, streams, estimates)


def get_entry_points(
    modules: Sequence[ModuleType] = TOPICS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
