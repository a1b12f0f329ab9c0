"""Catalog of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fundtrail.plans import (
    analytics,
    examples,
    feed,
    history,
    ingest,
    models,
    reports,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return _get_public_functions(
        ingest, feed, history, analytics, reports, streams, models
    )


def get_example_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every job, with any required keyword arguments bound to values for the sample datasets."""
    return get_all_jobs() | _get_public_functions(examples)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
