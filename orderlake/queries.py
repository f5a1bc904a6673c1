"""Discovery of the library's queries and reports by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from orderlake import plans, streaming
from orderlake.plans import models, quality, reports

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return the public functions whose required parameters are exactly ``(spark, data_dir)``."""
    functions = _find_public_functions(plans, streaming)
    return {
        name: f
        for name, f in functions.items()
        if get_required_params(f) == ["spark", "data_dir"]
    }


def find_reports(inputs: Collection[str]) -> dict[str, Callable[..., DataFrame]]:
    """Return the audits, reports and models whose required parameters are all in ``inputs``."""
    return {
        name: function
        for name, function in _find_public_functions(quality, reports, models).items()
        if inspect.signature(function).return_annotation is DataFrame
        and set(get_required_params(function)) <= set(inputs)
    }


def get_required_params(function: Callable) -> list[str]:
    """Return the names of a function's parameters that have no default."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _find_public_functions(*packages: ModuleType) -> dict[str, Callable]:
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
