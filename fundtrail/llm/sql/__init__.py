"""DuckDB reference SQL over ``documents``, for the parts of the corpus queries SQL can express."""

from __future__ import annotations

from pathlib import Path


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql`` from this package."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
