"""Job discovery for the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cleanmart import examples, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    required = [
        name for name, arg in signature.parameters.items() if arg.default is arg.empty
    ]
    return (
        required == ["spark", "input_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find public functions that require only ``(spark, input_dir)`` and return a DataFrame."""
    return dict(inspect.getmembers(module, _is_job))


def all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, examples):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(discover_jobs(importlib.import_module(module.name)))
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
