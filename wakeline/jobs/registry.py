"""Registry for looking up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.jobs import (
    analytics,
    causes,
    changelogs,
    event_files,
    feeds,
    housekeeping,
    ids,
    records,
    sizing,
    views,
)

_JOB_MODULES = (
    event_files,
    records,
    changelogs,
    feeds,
    views,
    causes,
    analytics,
    housekeeping,
    sizing,
    ids,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a job module, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
