"""Mapping source headers to the position fields and the as-of date.

Headers are stored as data, one ``array<string>`` per table, so a single Spark job can map any
number of tables with different schemas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    concat,
    concat_ws,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    transform,
    when,
)

from fundtrail.functions.arrays import bind
from fundtrail.functions.text import trim_whitespace

# The header keys that sponsors use for each field, in priority order.
FIELD_ALIASES = {
    "ticker": ["ticker", "symbol", "stockticker"],
    "name": ["name", "holding", "security", "securityname"],
    "shares": ["shares", "shs", "sharesparvalue"],
    "market_value": ["marketvalue", "marketvalueusd"],
    "weight": [
        "weight",
        "weighting",
        "weightings",
        "percentofnav",
        "weightofnav",
        "percentofnetassets",
        "pctofnav",
        "percentmarketvalue",
    ],
}
# Fallback if no weight alias matches: any key containing "weight" but not "average" or "avg".
WEIGHT_HEADER_PATTERN = r"\A(?!.*(?:average|avg)).*weight"
# The header keys for a table's as-of date, in priority order.
DATE_KEYS = ["date", "asofdate", "asof"]

REQUIRED_FIELDS = ("ticker", "name", "shares", "market_value")


def flatten_header(levels: Column) -> Column:
    """Join a column's header levels from top to bottom, skipping null and ``nan`` levels."""
    return trim_whitespace(concat_ws(" ", array_remove(levels, "nan")))


def single_row_headers(cells: Column) -> Column:
    """Return the headers of a table with a single header row."""
    return transform(cells, lambda cell: flatten_header(array(cell)))


def header_key(header: Column) -> Column:
    """Normalise a header to lowercase ASCII letters and digits."""
    return regexp_replace(lower(header), "[^a-z0-9]", "")


def has_ticker_column(headers: Column) -> Column:
    """Check whether a table has a ticker column, which identifies it as a positions table."""
    return arrays_overlap(transform(headers, header_key), lit(FIELD_ALIASES["ticker"]))


def deduplicated_header_keys(headers: Column) -> Column:
    """Return each column's key, or null if its header is an exact duplicate of an earlier one."""

    def to_keys(names: Column) -> Column:
        return transform(
            names,
            lambda name, i: when(array_position(names, name) > i, header_key(name)),
        )

    return bind(headers, to_keys)


def find_column_index(keys: Column, key: Column) -> Column:
    """Return the zero-based index of the rightmost column with this key, or null."""
    return array_max(transform(keys, lambda candidate, i: when(candidate == key, i)))


def field_column_indices(keys: Column) -> dict[str, Column]:
    """Map each ``<field>_col`` to its column index, given a table's ``deduplicated_header_keys``."""
    indices = {}
    for field, aliases in FIELD_ALIASES.items():
        matches = array_intersect(lit(aliases), keys)
        if field == "weight":
            matches = concat(
                matches, F.filter(keys, lambda key: key.rlike(WEIGHT_HEADER_PATTERN))
            )
        indices[f"{field}_col"] = bind(
            get(matches, 0), lambda best_key: find_column_index(keys, best_key)
        )
    return indices


def date_column_indices(keys: Column) -> Column:
    """Return the column index of each of ``DATE_KEYS``, with null for missing keys."""
    return transform(lit(DATE_KEYS), lambda key: find_column_index(keys, key))


def missing_fields() -> Column:
    """Return a sorted array of the required fields whose ``<field>_col`` is null."""
    missing = [when(isnull(f"{field}_col"), field) for field in sorted(REQUIRED_FIELDS)]
    return array_compact(array(*missing))
