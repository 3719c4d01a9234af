"""Discovery of named queries: the public ``(spark, data_dir)`` functions in each area's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = ("ingest", "jobs", "risk", "quality", "plans", "linear", "models", "streaming")

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries keyed by name, in definition order."""
    module = importlib.import_module(f"reefwright.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
