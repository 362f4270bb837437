"""Parsing as-of dates from cells and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    regexp_substr,
    translate,
    try_to_date,
    year,
)

from fundtrail.functions.text import trim_whitespace

# Supported date formats, as (regex, Spark datetime pattern) pairs.
DATE_FORMATS = (
    (r"\A\d{4}-\d\d?-\d\d?(?=\z|[ T]\d)", "yyyy-M-d"),
    (r"\A\d\d?/\d\d?/\d{4}\z", "M/d/yyyy"),
    (r"\A\d{4}/\d\d?/\d\d?\z", "yyyy/M/d"),
    (r"\A[A-Za-z]{3} \d\d?, \d{4}\z", "MMM d, yyyy"),
    (r"\A[A-Za-z]{4,9} \d\d?, \d{4}\z", "MMMM d, yyyy"),
    (r"\A\d\d?-[A-Za-z]{3}-\d{4}\z", "d-MMM-yyyy"),
    (r"\A\d{8}\z", "yyyyMMdd"),
)

# Date formats for file names, matched after replacing underscores with hyphens.
FILE_NAME_DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d\d-\d\d-\d{4}", "MM-dd-yyyy"),
)


def parse_date(text: Column) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, or return null. A time after an ISO date is ignored."""
    return _parse_first_valid_date(trim_whitespace(text), DATE_FORMATS)


def parse_file_name_date(stem: Column) -> Column:
    """Parse the date in a file stem. Only the leftmost match of each format is tried."""
    return _parse_first_valid_date(translate(stem, "_", "-"), FILE_NAME_DATE_FORMATS)


def _parse_first_valid_date(
    text: Column, formats: tuple[tuple[str, str], ...]
) -> Column:
    candidates = [
        try_to_date(regexp_substr(text, lit(regex)), pattern)
        for regex, pattern in formats
    ]
    # Spark's calendar accepts year 0, which is not valid in real dates.
    return get(F.filter(array(*candidates), lambda date: year(date) > 0), 0)
