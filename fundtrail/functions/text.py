"""Normalising raw cell text before parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# Missing-value markers used by spreadsheets and data frame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return null if the untrimmed cell exactly matches one of ``tokens``, otherwise the cell."""
    return when(~cell.isin(list(tokens)), cell)


def trim_whitespace(text: Column | str) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))
