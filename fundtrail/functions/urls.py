"""Resolving links against a base URL, as in RFC 3986, section 5.2."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

# Each group includes its delimiter, to distinguish an empty component from a missing one.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


class _UrlParts(NamedTuple):
    scheme: Column
    authority: Column
    path: Column
    query: Column
    fragment: Column


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL, preserving case, query and fragment."""
    base = _split_url(base_url)
    link = _split_url(href)
    has_scheme_or_host = concat(link.scheme, link.authority) != ""
    uses_base_path = ~has_scheme_or_host & (link.path == "")

    base_dir = when((base.authority != "") & (base.path == ""), "/").otherwise(
        regexp_extract(base.path, r"(?s)\A.*/", 0)
    )
    path = when(has_scheme_or_host | link.path.startswith("/"), link.path).otherwise(
        concat(base_dir, link.path)
    )
    return concat(
        when(link.scheme != "", link.scheme).otherwise(base.scheme),
        when(has_scheme_or_host, link.authority).otherwise(base.authority),
        when(uses_base_path, base.path).otherwise(_remove_dot_segments(path)),
        when(uses_base_path & (link.query == ""), base.query).otherwise(link.query),
        link.fragment,
    )


def _split_url(url: Column) -> _UrlParts:
    return _UrlParts(
        *(regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(acc, r"/?[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    # A path ending in "." or ".." refers to a directory, so it needs a trailing slash.
    normalised_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(split(normalised_path, "(?=/)"), lit(""), apply_segment)
