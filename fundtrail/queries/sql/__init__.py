"""Reference DuckDB SQL that the tests compare each query's results against.

``NAME.sql`` corresponds to the query of the same name and reads the input tables as views. The
statements favor readability over scalability. ``{{other}}`` includes the SQL of another file, and
``{{other: x}}`` includes it with ``x`` substituted for ``$value``. Reusable fragments that are not
standalone queries live in ``shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def load_sql(name: str, value: str | None = None) -> str:
    """Load the SQL for a query or shared fragment, expanding includes recursively."""
    directory = SQL_DIR if name in names() else SQL_DIR / "shared"
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8").strip()
    sql = sql.replace("$value", value) if value else sql
    return re.sub(
        r"\{\{(\w+)(?:: (.+?))?\}\}",
        lambda match: f"({load_sql(*match.groups())})",
        sql,
    )
