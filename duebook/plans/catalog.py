"""Catalog of batch jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find this package's public functions whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module_info.name and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = func
    return jobs


def purpose(job: Callable) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
