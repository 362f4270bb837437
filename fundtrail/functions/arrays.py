"""Helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    inline,
    lit,
    size,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates a lambda's body for each array element, and may inline an earlier column
    into it. Binding hoists an expensive expression, such as a parsed header, out of the loop.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters do not recompute them.

    With ``withColumns``, Spark inlines a column's expression into each filter that it pushes down.
    Filters on a generator's output are not pushed down.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))


def pad_with_nulls(cells: Column, width: Column) -> Column:
    """Right-pad a string array with nulls to ``width`` elements."""
    return concat(cells, array_repeat(lit(None).cast("string"), width - size(cells)))
