"""Plan discovery by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from bindloom import plans


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes ``(spark, data_dir)``, by name."""
    plans_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, func in functions:
            param_names = list(inspect.signature(func).parameters)
            is_public = func.__module__ == module.name and not name.startswith("_")
            if is_public and param_names[:2] == ["spark", "data_dir"]:
                plans_by_name[name] = func
    return plans_by_name
