"""Load the reference SQL statements that are stored next to the queries and used by tests to verify their results."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """List the queries that have a SQL statement. Files prefixed with an underscore are shared fragments."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def render_statement(name: str) -> str:
    """Return a query's DuckDB SQL, recursively replacing each ``{{other}}`` with the contents of that file."""
    template = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: render_statement(match[1]), template)
