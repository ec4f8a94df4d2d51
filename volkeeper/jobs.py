"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from volkeeper.plans import (
    audits,
    backup,
    delivery,
    estimates,
    insights,
    listings,
    lookups,
    previews,
    reporting,
    retention,
    service,
    storage,
    upkeep,
)
from volkeeper.streaming import backups, calls, requests, timeouts

_WRITE_JOB_MODULES = (
    backup,
    retention,
    reporting,
    delivery,
    service,
    storage,
    listings,
    upkeep,
)
_QUERY_JOB_MODULES = (lookups, previews, audits, insights, estimates)
_STREAMING_JOB_MODULES = (calls, backups, timeouts, requests)


def _is_job(function: Callable) -> bool:
    """Check whether a function is public, takes ``spark`` first and returns a DataFrame."""
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and next(iter(signature.parameters), None) == "spark"
        and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_WRITE_JOB_MODULES, *_QUERY_JOB_MODULES, *_STREAMING_JOB_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
