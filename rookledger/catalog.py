"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from rookledger import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: job for name, job in vars(module).items() if _is_job(job, module.__name__)
    }


def _is_job(obj: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module_name
        or obj.__name__[0] == "_"
    ):
        return False
    signature = inspect.signature(obj)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
