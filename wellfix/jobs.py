"""Job discovery and introspection."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wellfix import plans, streaming

Job = Callable[..., DataFrame]
_JOB_INPUT_PARAMS = ["spark", "data_dir"]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take `(spark, data_dir)`, excluding the `read_*` input readers."""
    members = inspect.getmembers(
        module,
        lambda member: inspect.isfunction(member)
        and member.__module__ == module.__name__,
    )
    return {
        name: job
        for name, job in members
        if not name.startswith(("_", "read_"))
        and _leading_param_names(job) == _JOB_INPUT_PARAMS
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _leading_param_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[:2]


def options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters with their defaults."""
    return dict(job.__kwdefaults__ or {})


def get_job_summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
