"""Predefined queries: functions that take a session and a dataset path and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    baskets,
    crawl,
    estimates,
    history,
    inflation,
    market,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            store,
            crawl,
            baskets,
            inflation,
            history,
            market,
            estimates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL used to test each query that can be expressed in SQL."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
