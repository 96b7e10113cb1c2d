"""Predefined queries over a warehouse of orders, payments and device readings.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
All use the deployment settings in ``settings.json``. The input directory is never modified: writes
go to a temporary state directory, which is removed when the Spark application ends.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from lettermend.queries import merges, parsing, repairs, reports, runs, streams, triage


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions with a ``(spark, sf_dir)`` signature, keyed by name."""
    return {
        name: function
        for module in (runs, triage, parsing, repairs, merges, reports, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def get_duckdb_sql(name: str) -> str:
    """Return an independent reference implementation of the named query in DuckDB SQL."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text()
