"""Predefined queries over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The input dataset is never modified. Queries that write tables use a new directory under the session's
shared directory and return the data read back from it. Each `NAME_sql` module contains the DuckDB
reference SQL for the queries in `NAME`; the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import new_work_dir
from tickloom.sources.tables import Table

QUERY_MODULES = (
    "ticks",
    "bars",
    "indicators",
    "labels",
    "training_data",
    "models",
    "scores",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def create_working_copy(
    table_factory: Callable[[SparkSession, str], Table], df: DataFrame, dir_label: str
) -> Table:
    """Write `df` to a new partitioned table, for use by jobs that update a table in place."""
    table = table_factory(df.sparkSession, new_work_dir(df.sparkSession, dir_label))
    table.add(table.balance(df))
    return table
