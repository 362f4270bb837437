"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from fundtrail.queries import (
    cleaning,
    comparisons,
    documents,
    history,
    ingest,
    learning,
    market,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        comparisons,
        documents,
        cleaning,
        ingest,
        history,
        market,
        learning,
        streams,
    )
    for name, function in vars(module).items()
    if isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
