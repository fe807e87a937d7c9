"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from stakesignal import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in vars(import_module(module.name)).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module.name
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _is_job(function: Callable) -> bool:
    return not function.__name__.startswith("_") and parameters(function)[:2] == [
        "spark",
        "data_dir",
    ]
