"""Job discovery. A job is any public function that takes a session and a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("pagetide.streaming", "pagetide.plans", "pagetide.learning")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Scan the job packages and return their jobs, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_job(name, function)
                ):
                    jobs[name] = function
    return jobs


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _is_job(name: str, function: Callable) -> bool:
    return not name.startswith("_") and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]
