"""Predicates on positions and position changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, lower, upper, when


def is_cash() -> Column:
    """Whether ``ticker`` or ``name`` contains "cash" in any case, as "Cashmere Mills" does."""
    return lower(concat_ws(" ", "ticker", "name")).contains("cash")


def is_ticker(wanted: Column) -> Column:
    """Check whether ``ticker`` equals ``wanted``, ignoring case. Nulls never match."""
    return coalesce(upper("ticker") == upper(wanted), lit(False))


def is_resized() -> Column:
    """Check whether a diff row is held on both dates with any nonzero change in shares."""
    return expr("status = 'changed' AND shares_delta != 0")


def is_traded() -> Column:
    """Check whether a diff row was opened, closed or resized. Price-only changes are not trades."""
    return expr("status != 'changed' OR shares_delta != 0")


def direction(delta: Column) -> Column:
    """Return ``Up``, ``Down`` or ``Flat`` based on the sign of ``delta``, or null if it is null."""
    return when(delta > 0, "Up").when(delta < 0, "Down").when(delta == 0, "Flat")
