"""Job discovery for the command line and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewatt import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``plans`` and ``streaming`` whose first parameters are ``spark, input_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def saves_outputs(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job takes an ``output_dir``, which means it writes its own tables."""
    return "output_dir" in inspect.signature(job).parameters
