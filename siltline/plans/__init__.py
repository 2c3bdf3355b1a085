"""Prebuilt jobs and reports for the change feeds of a coupon service.

Each plan takes a Spark session and the directory of captured feeds (see `feeds`), and returns a
DataFrame. Plans that write tables do so in a new `Workspace`. If a result can be expressed in SQL,
a DuckDB query named after the function is stored next to its module, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans by name: this package's public functions that take only `spark` and `data_dir` positionally."""
    modules = [
        import_module(module.name) for module in walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def sql_of(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query over the feed views, or None if it has none."""
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
