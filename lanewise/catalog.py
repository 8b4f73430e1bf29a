"""Query registry. A query is any public function that takes `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lanewise import jobs, ml, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _iter_query_modules() -> Iterator[ModuleType]:
    for package in (jobs, plans, streaming, ml):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return {
        name: query
        for module in _iter_query_modules()
        for name, query in inspect.getmembers(module, _is_query)
    }
