"""Discovery of built-in jobs. A job is a public function that takes `(spark, source, ...)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "exports",
    "features",
    "models",
    "plans",
    "quality",
    "refresh",
    "streaming",
)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by the module that defines them."""
    jobs = {}
    for package in (
        importlib.import_module(f"paddock.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
