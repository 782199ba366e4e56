"""Registry of jobs that can be run by name, for example from the CLI."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("footfall.plans", "footfall.streaming", "footfall.models")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir, **options)`` function under its name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, sorted by module."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))
