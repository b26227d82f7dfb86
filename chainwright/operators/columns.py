"""Helpers for column expressions that are expensive to evaluate or construct."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession


def with_costly_columns(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each once however many filters reference it.

    Predicate pushdown inlines a column's whole expression into every downstream filter on it. An
    unpivot prevents this, and unpivoting a single column leaves the rows unchanged. Filters on
    other columns are still pushed down to the scan, and unused columns are still pruned.
    """
    temp_names = {name: f"_draft_{name}" for name in columns}
    rows = rows.withColumns({temp_names[name]: columns[name] for name in columns}).drop(
        *columns
    )
    for name, temp_name in temp_names.items():
        rows = rows.unpivot("*", temp_name, "_label", name).drop(temp_name, "_label")
    return rows


@lru_cache(maxsize=32)
def built_once(spark: SparkSession, build: Callable):
    """Return the result of ``build``, cached per session, for fixed expressions shared by jobs.

    PySpark makes about a dozen calls into the JVM for each operator of an expression.
    """
    return build()
