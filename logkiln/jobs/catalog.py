"""Registry of built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logkiln.jobs import (
    analysis,
    drills,
    health,
    learning,
    loading,
    parsing,
    previews,
    streams,
    upkeep,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            parsing,
            previews,
            drills,
            upkeep,
            health,
            analysis,
            streams,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
