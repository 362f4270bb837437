"""Parsing archive paths of the form ``FUND/name`` or ``FUND/folders/name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
)


def file_extension(path: Column | str) -> Column:
    """Return the last extension in lowercase, or "" if there is none, as in the dotfile ``.csv``."""
    return lower(regexp_extract(path, r"[^/]\.([^./]+)\z", 1))


def stem(path: Column | str) -> Column:
    """Return the file name without its parent folders and last extension."""
    return regexp_replace(substring_index(path, "/", -1), r"(?s)(?<=.)\.[^.]+\z", "")


def path_sort_key(path: Column | str) -> Column:
    """Return a key that sorts paths by component: ``F/2024/z`` before ``F/2024-fixes/a``."""
    return split(path, "/")


def is_top_level(path: Column | str) -> Column:
    """Check whether the file is directly inside its fund's folder."""
    return size(path_sort_key(path)) == 2
