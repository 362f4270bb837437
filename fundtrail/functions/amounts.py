"""Parsing, summing and rounding amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    rint,
    translate,
    when,
)

# Stricter than Spark's cast, which also accepts '12d', '0x1p3', 'inf' and 'NaN'.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

MICROS_PER_UNIT = 1e6


def parse_amount(text: Column | str) -> Column:
    """Parse accounting text such as ``($1,234.50)`` or ``5.25%`` to a finite double, or null.

    Commas are thousands separators, and percentages are not divided by 100.
    """
    numeric_text = regexp_extract(
        translate(text, "(,$%)", "-"), rf"(?U)\A\s*+({DECIMAL_PATTERN})\s*+\z", 1
    )
    number = nullif(numeric_text, lit("")).cast("double")
    # Modulo infinity preserves finite values and gives NaN for values that overflow a double.
    return nanvl(number % math.inf, lit(None))


def stable_sum(amount: Column | str) -> Column:
    """Sum decimal amounts independently of row order, returning 0 if there are none.

    A plain sum of doubles depends on partitioning and leaves rounding error where amounts cancel.
    Whole units and millionths are therefore summed separately as integers, which doubles represent
    exactly. Only digits beyond the sixth decimal place are subject to floating-point error.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    units = rint(amount)
    fraction_micros = (amount - units) * MICROS_PER_UNIT
    micros = rint(fraction_micros)
    has_residual = rint(amount * MICROS_PER_UNIT) / MICROS_PER_UNIT != amount
    residual = when(has_residual, fraction_micros - micros).otherwise(0.0)
    total = (
        F.sum(units) * MICROS_PER_UNIT + F.sum(micros) + F.sum(residual)
    ) / MICROS_PER_UNIT
    return coalesce(total, lit(0.0))


def round_to_cents(dollars: Column | str) -> Column:
    """Round a dollar amount to the nearest cent."""
    return F.round(dollars, 2)
