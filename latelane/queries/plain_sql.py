"""Reference SQL implementations of the queries, run in DuckDB against views named after the input tables.

The statements in `sql/` favour readability over scalability. They document each query's semantics,
and the tests compare the Spark results against them. A `{{name}}` placeholder expands to the
statement in `sql/parts/name.sql`, falling back to `sql/name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    part_path = _SQL_DIR / "parts" / f"{name}.sql"
    template = (
        part_path if part_path.exists() else _SQL_DIR / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))
